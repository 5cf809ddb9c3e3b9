-- Revenue, orders and order value per calendar month.
SELECT strftime(order_date, '%Y-%m') AS year_month,
       sum(net_amount)::DOUBLE AS total_net_revenue,
       count(DISTINCT order_id) AS total_orders,
       round((total_net_revenue / total_orders)::DECIMAL(38, 9), 2)::DOUBLE AS average_order_value
FROM shop_orders
GROUP BY year_month
ORDER BY year_month NULLS FIRST
