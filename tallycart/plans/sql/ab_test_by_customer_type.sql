-- The checkout test per variant, for new and for repeat customers.
SELECT ab_variant,
       if(order_date - signup_date BETWEEN 0 AND 60, 'New', 'Repeat') AS customer_type,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       sum(net_amount)::DOUBLE AS total_net_revenue,
       round(avg(net_amount)::DECIMAL(38, 9), 2)::DOUBLE AS average_order_value
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE order_date >= DATE '2024-06-01' AND ab_variant IN ('A', 'B')
GROUP BY ALL
ORDER BY customer_type, ab_variant
