-- Recency, frequency and spend scores from the share of buyers who are strictly worse.
WITH once AS (
    SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
standing AS (
    SELECT customer_id, ((SELECT max(order_date) FROM once) - max(order_date))::INTEGER AS days,
           count(*) AS orders, coalesce(sum(net_amount), 0) AS spend, count(*) OVER () AS everyone
    FROM once
    GROUP BY customer_id
)
SELECT customer_id, days AS recency_days, orders AS total_orders, spend::DOUBLE AS total_spend,
       (1 + 5 * (rank() OVER (ORDER BY days DESC) - 1) // everyone)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // everyone)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // everyone)::INTEGER AS spend_score
FROM standing
