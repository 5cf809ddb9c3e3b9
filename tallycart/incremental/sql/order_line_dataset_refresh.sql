-- The line dataset rebuilt in full from the current orders.
WITH winners AS (
    SELECT * FROM shop_order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
current_orders AS (
    SELECT DISTINCT * FROM shop_orders ANTI JOIN winners USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM winners WHERE op <> 'delete'
)
SELECT item_id, order_id, customer_id, order_date, order_year, order_month, region, device,
       channel AS sales_channel, category, line_total, margin_pct, is_returned
FROM (SELECT DISTINCT * FROM shop_order_items)
JOIN shop_products USING (product_id)
JOIN current_orders USING (order_id)
JOIN shop_customers USING (customer_id)
