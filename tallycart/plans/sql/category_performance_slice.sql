-- Category performance of web and app orders in the last quarter of 2024, by region and device.
SELECT region, device, category,
       sum(line_total)::DOUBLE AS total_revenue,
       round(avg(margin_pct)::DECIMAL(38, 9), 2)::DOUBLE AS average_margin_pct,
       round((100 * count(DISTINCT order_id) FILTER (is_returned = 1)
              / count(DISTINCT order_id))::DECIMAL(38, 9), 2)::DOUBLE AS return_rate_pct
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
WHERE order_year = 2024 AND order_month IN (10, 11, 12) AND channel IN ('web', 'app')
GROUP BY ALL
