-- Kept revenue and the profit on it per category and stored year.
WITH lines AS (
    SELECT *, is_returned IS DISTINCT FROM 1 AS kept
    FROM (SELECT DISTINCT * FROM shop_order_items)
    JOIN shop_products USING (product_id)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE line_total IS NOT NULL
)
SELECT category, order_year,
       sum(line_total)::DOUBLE AS total_revenue,
       coalesce(sum(line_total) FILTER (NOT kept), 0)::DOUBLE AS returned_revenue,
       coalesce(sum(line_total) FILTER (kept), 0)::DOUBLE AS kept_revenue,
       coalesce(sum(line_total::DECIMAL(30, 2) * margin_pct * 0.01) FILTER (kept), 0)::DOUBLE
           AS gross_profit,
       100 * gross_profit / nullif(sum(line_total) FILTER (kept AND margin_pct IS NOT NULL), 0)
           AS weighted_margin_pct
FROM lines
GROUP BY category, order_year
