-- Repeat buyers and the days between consecutive orders per channel.
WITH waits AS (
    SELECT acquisition_chan, customer_id,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS days
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL
),
placed AS (
    SELECT *, count(days) OVER (PARTITION BY acquisition_chan ORDER BY days) AS at_most,
           count(days) OVER (PARTITION BY acquisition_chan) AS all_gaps
    FROM waits
)
SELECT acquisition_chan AS acquisition_channel,
       count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (days IS NOT NULL) AS repeat_buyers,
       count(days) AS gaps,
       avg(days) AS mean_gap_days,
       (min(days) FILTER (2 * at_most >= all_gaps))::INTEGER AS median_gap_days,
       (min(days) FILTER (10 * at_most >= 9 * all_gaps))::INTEGER AS p90_gap_days
FROM placed
GROUP BY ALL
