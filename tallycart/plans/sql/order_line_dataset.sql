-- Every order line with its order, product and customer.
SELECT item_id, order_id, customer_id, order_date, order_year, order_month, region, device,
       channel AS sales_channel, category, line_total, margin_pct, is_returned
FROM shop_order_items
JOIN shop_products USING (product_id)
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
ORDER BY order_date NULLS FIRST, item_id
