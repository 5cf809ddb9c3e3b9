-- The monthly trend over all orders, each counted once.
SELECT strftime(order_date, '%Y-%m') AS year_month,
       sum(net_amount)::DOUBLE AS total_net_revenue,
       count(DISTINCT order_id) AS total_orders,
       round((total_net_revenue / total_orders)::DECIMAL(38, 9), 2)::DOUBLE AS average_order_value
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY year_month
