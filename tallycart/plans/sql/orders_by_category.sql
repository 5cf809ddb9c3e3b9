-- The distinct orders that touch each category.
SELECT category, count(DISTINCT order_id) AS total_orders
FROM shop_order_items JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)
GROUP BY ALL
