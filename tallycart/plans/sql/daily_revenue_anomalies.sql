-- Each region's daily revenue, in cents, against the median and deviation of the 28 days before.
WITH daily AS (
    SELECT region, order_date, (sum(net_amount) * 100)::DOUBLE AS cents
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM daily
), recent AS (
    SELECT regions.region, day, coalesce(cents, 0) AS today,
        list(coalesce(cents, 0)) OVER (
            PARTITION BY regions.region ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM (SELECT DISTINCT region FROM daily) AS regions CROSS JOIN calendar
    LEFT JOIN daily ON daily.region IS NOT DISTINCT FROM regions.region AND order_date = day
), levels AS (
    SELECT *, list_median(earlier) AS usual FROM recent WHERE len(earlier) = 28
), spreads AS (
    SELECT *, list_median([abs(cents - usual) FOR cents IN earlier]) AS deviation FROM levels
)
SELECT region, day AS order_date, today / 100 AS net_revenue, usual / 100 AS usual_revenue,
    deviation / 100 AS usual_deviation,
    CASE
        WHEN deviation = 0 THEN NULL
        WHEN today - usual > 5 * deviation THEN 'high'
        WHEN usual - today > 5 * deviation THEN 'low'
        ELSE 'normal'
    END AS anomaly
FROM spreads
