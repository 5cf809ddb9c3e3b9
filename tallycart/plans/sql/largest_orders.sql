-- The ten orders of the greatest amount.
SELECT DISTINCT order_id, customer_id, order_date, net_amount
FROM shop_orders
ORDER BY net_amount DESC NULLS LAST, order_id
LIMIT 10
