-- Revenue, orders and order value per customer.
SELECT customer_id,
       sum(net_amount)::DOUBLE AS total_net_revenue,
       count(DISTINCT order_id) AS total_orders,
       round((sum(net_amount) / count(DISTINCT order_id))::DECIMAL(38, 9), 2)::DOUBLE
           AS average_order_value
FROM shop_orders
GROUP BY ALL
