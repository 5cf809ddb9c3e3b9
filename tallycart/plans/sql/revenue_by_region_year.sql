-- Revenue, orders and order value of known customers by region and stored year.
SELECT region, order_year,
       sum(net_amount)::DOUBLE AS total_net_revenue,
       count(DISTINCT order_id) AS total_orders,
       round((total_net_revenue / total_orders)::DECIMAL(38, 9), 2)::DOUBLE AS average_order_value
FROM shop_orders JOIN shop_customers USING (customer_id)
GROUP BY region, order_year
ORDER BY region NULLS FIRST, order_year NULLS FIRST
