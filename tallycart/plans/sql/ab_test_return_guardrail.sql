-- A z-test of the difference in return rate, with errors clustered by customer.
WITH segmented AS (
    SELECT customer_id, ab_variant, if(is_returned = 1, 100, 0) AS points,
           unnest(['Overall', if(order_date - signup_date BETWEEN 0 AND 60, 'New', 'Repeat')])
               AS segment
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)
    WHERE order_date >= DATE '2024-06-01' AND ab_variant IN ('A', 'B')
),
shares AS (
    SELECT segment, customer_id,
           if(ab_variant = 'A', -1, 1) * (points * count(*) OVER side - sum(points) OVER side)
               / pow(count(*) OVER side, 2) AS share
    FROM segmented
    WINDOW side AS (PARTITION BY segment, ab_variant)
),
errors AS (
    SELECT segment, sqrt(sum(share * share)) AS standard_error
    FROM (SELECT segment, sum(share) AS share FROM shares GROUP BY segment, customer_id)
    GROUP BY segment
),
sides AS (
    SELECT segment,
           count(*) FILTER (ab_variant = 'A') AS orders_a,
           count(*) FILTER (ab_variant = 'B') AS orders_b,
           avg(points) FILTER (ab_variant = 'B') - avg(points) FILTER (ab_variant = 'A')
               AS return_rate_difference
    FROM segmented
    GROUP BY segment
)
SELECT *, return_rate_difference / nullif(standard_error, 0) AS z_score,
       return_rate_difference - 1.96 * standard_error AS ci_low,
       return_rate_difference + 1.96 * standard_error AS ci_high,
       coalesce(abs(z_score) > 1.96, false) AS significant
FROM sides JOIN errors USING (segment)
WHERE orders_a > 0 AND orders_b > 0
