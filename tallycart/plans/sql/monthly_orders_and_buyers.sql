-- Distinct orders and customers per month.
SELECT strftime(order_date, '%Y-%m') AS year_month,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers
FROM shop_orders
GROUP BY ALL
