-- The days from signup to each known buyer's first order.
SELECT customer_id, min(order_date - signup_date)::INTEGER AS days_to_first_order
FROM shop_orders JOIN shop_customers USING (customer_id)
GROUP BY ALL
