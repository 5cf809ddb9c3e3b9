-- The order rows that take part in the checkout test.
SELECT order_id, customer_id, order_date, net_amount, ab_variant
FROM shop_orders
WHERE order_date >= DATE '2024-06-01' AND ab_variant IN ('A', 'B')
