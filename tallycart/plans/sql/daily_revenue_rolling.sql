-- Daily, trailing and year-to-date figures, by pairing each day with the year before it.
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM shop_orders
),
seen AS (
    SELECT day, day - order_date AS age, year(order_date) = year(day) AS this_year,
           customer_id, net_amount
    FROM days LEFT JOIN (SELECT DISTINCT * FROM shop_orders) ON order_date BETWEEN day - 366 AND day
)
SELECT day AS order_date,
       count(*) FILTER (age = 0) AS total_orders,
       coalesce(sum(net_amount) FILTER (age = 0), 0)::DOUBLE AS net_revenue,
       coalesce(sum(net_amount) FILTER (age < 7), 0)::DOUBLE AS revenue_7d,
       coalesce(sum(net_amount) FILTER (age < 28), 0)::DOUBLE AS revenue_28d,
       count(DISTINCT customer_id) FILTER (age < 28) AS buyers_28d,
       coalesce(sum(net_amount) FILTER (this_year), 0)::DOUBLE AS revenue_ytd
FROM seen
GROUP BY day
