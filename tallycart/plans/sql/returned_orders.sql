-- The returned order rows.
SELECT order_id, customer_id, order_date, net_amount FROM shop_orders WHERE is_returned = 1
