-- Mean order value per customer and variant, adjusted for orders before the test.
WITH once AS (
    SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
during AS (
    SELECT customer_id, min(ab_variant) AS variant, avg(net_amount) AS y
    FROM once
    WHERE order_date >= DATE '2024-06-01' AND ab_variant IN ('A', 'B') AND net_amount IS NOT NULL
    GROUP BY customer_id
    HAVING count(DISTINCT ab_variant) = 1
),
earlier AS (
    SELECT customer_id, avg(net_amount) AS x
    FROM once
    WHERE order_date < DATE '2024-06-01'
    GROUP BY customer_id
),
centred AS (
    SELECT variant, y, round(coalesce(x - avg(x) OVER (), 0), 11) AS offset_x
    FROM during LEFT JOIN earlier USING (customer_id)
),
sloped AS (
    SELECT *, coalesce(covar_pop(offset_x, y) OVER () / nullif(var_pop(offset_x) OVER (), 0), 0)
                  AS theta
    FROM centred
)
SELECT variant AS ab_variant, count(*) AS total_customers, theta,
       avg(y) AS raw_mean, avg(y - theta * offset_x) AS adjusted_mean,
       var_samp(y) AS raw_variance, var_samp(y - theta * offset_x) AS adjusted_variance
FROM sloped
GROUP BY variant, theta
