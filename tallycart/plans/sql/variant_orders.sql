-- The order rows that carry a checkout variant.
SELECT order_id, customer_id, order_date, net_amount, ab_variant
FROM shop_orders
WHERE ab_variant IN ('A', 'B')
