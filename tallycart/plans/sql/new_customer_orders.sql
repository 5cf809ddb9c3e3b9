-- The order rows placed within 60 days of signup.
SELECT order_id, customer_id, order_date, net_amount,
       (order_date - signup_date)::INTEGER AS days_since_signup
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE days_since_signup BETWEEN 0 AND 60
