-- Revenue, mean margin and share of returned orders per category.
SELECT category,
       sum(line_total)::DOUBLE AS total_revenue,
       round(avg(margin_pct)::DECIMAL(38, 9), 2)::DOUBLE AS average_margin_pct,
       round((100 * count(DISTINCT order_id) FILTER (is_returned = 1)
              / count(DISTINCT order_id))::DECIMAL(38, 9), 2)::DOUBLE AS return_rate_pct
FROM shop_order_items JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)
GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST
