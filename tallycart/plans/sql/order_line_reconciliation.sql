-- The orders whose amount and lines disagree.
WITH compared AS (
    SELECT coalesce(o.order_id, i.order_id) AS order_id,
           CASE WHEN count(o.order_id) = 0 THEN 'no_order'
                WHEN count(item_id) = 0 THEN 'no_lines'
                WHEN net_amount IS NULL OR count(line_total) < count(item_id) THEN 'missing_amount'
                WHEN net_amount <> sum(line_total) THEN 'amount_mismatch' END AS problem,
           net_amount,
           count(item_id) AS line_count,
           sum(line_total)::DOUBLE AS lines_total,
           (coalesce(net_amount, 0) - coalesce(sum(line_total), 0))::DOUBLE AS difference
    FROM (SELECT DISTINCT * FROM shop_orders) o
    FULL JOIN (SELECT DISTINCT * FROM shop_order_items) i ON o.order_id = i.order_id
    GROUP BY coalesce(o.order_id, i.order_id), net_amount
)
SELECT * FROM compared WHERE problem IS NOT NULL
