-- The checkout test per variant.
SELECT ab_variant,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       sum(net_amount)::DOUBLE AS total_net_revenue,
       round(avg(net_amount)::DECIMAL(38, 9), 2)::DOUBLE AS average_order_value
FROM shop_orders
WHERE order_date >= DATE '2024-06-01' AND ab_variant IN ('A', 'B')
GROUP BY ALL
ORDER BY ab_variant
