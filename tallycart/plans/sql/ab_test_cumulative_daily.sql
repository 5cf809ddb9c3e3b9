-- Each variant's figures through each day, by pairing the day with all orders up to it.
WITH test AS (
    SELECT DISTINCT * FROM shop_orders
    WHERE order_date >= DATE '2024-06-01' AND ab_variant IN ('A', 'B')
)
SELECT day.ab_variant, day.order_date,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       sum(net_amount)::DOUBLE AS total_net_revenue,
       avg(net_amount) AS average_order_value,
       100 * count(*) FILTER (is_returned = 1) / count(*) AS return_rate_pct
FROM (SELECT DISTINCT ab_variant, order_date FROM test) day
JOIN test ON test.ab_variant = day.ab_variant AND test.order_date <= day.order_date
GROUP BY ALL
