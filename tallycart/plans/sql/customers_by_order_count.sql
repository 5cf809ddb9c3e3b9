-- Customers and their spend by their number of orders.
WITH spends AS (
    SELECT count(DISTINCT order_id) AS total_orders, sum(net_amount) AS spend
    FROM shop_orders
    GROUP BY customer_id
)
SELECT total_orders, count(*) AS total_customers, sum(spend)::DOUBLE AS total_spend
FROM spends
GROUP BY ALL
