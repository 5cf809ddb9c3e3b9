-- The order rows of known customers, with the customer's region.
SELECT order_id, customer_id, order_date, net_amount, order_year, region
FROM shop_orders JOIN shop_customers USING (customer_id)
