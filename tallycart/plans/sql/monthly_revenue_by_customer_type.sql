-- The monthly trend of new and of repeat customers.
SELECT strftime(order_date, '%Y-%m') AS year_month,
       if(order_date - signup_date BETWEEN 0 AND 60, 'New', 'Repeat') AS customer_type,
       sum(net_amount)::DOUBLE AS total_net_revenue,
       count(DISTINCT order_id) AS total_orders,
       round((sum(net_amount) / count(DISTINCT order_id))::DECIMAL(38, 9), 2)::DOUBLE
           AS average_order_value
FROM shop_orders JOIN shop_customers USING (customer_id)
GROUP BY ALL
