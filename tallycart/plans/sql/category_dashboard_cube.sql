-- Category performance for every subset of the five dashboard filters.
SELECT grouping(order_year, order_month, region, channel, device)::INTEGER AS rolled_up,
       order_year, order_month, region, channel AS sales_channel, device, category,
       sum(line_total)::DOUBLE AS total_revenue,
       round(avg(margin_pct)::DECIMAL(38, 9), 2)::DOUBLE AS average_margin_pct,
       count(DISTINCT order_id) AS total_orders,
       round((100 * count(DISTINCT order_id) FILTER (is_returned = 1)
              / count(DISTINCT order_id))::DECIMAL(38, 9), 2)::DOUBLE AS return_rate_pct
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
GROUP BY category, CUBE (order_year, order_month, region, channel, device)
