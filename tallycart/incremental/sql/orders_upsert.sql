-- The orders with the whole feed applied at once.
WITH winners AS (
    SELECT * FROM shop_order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
current_orders AS (
    SELECT DISTINCT * FROM shop_orders ANTI JOIN winners USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM winners WHERE op <> 'delete'
)
SELECT * FROM current_orders
