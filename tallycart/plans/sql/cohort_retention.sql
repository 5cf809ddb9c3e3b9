-- Active buyers and revenue by first month and months since.
WITH once AS (
    SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (
    SELECT customer_id, strftime(min(order_date), '%Y-%m') AS cohort_month,
           date_trunc('month', min(order_date)) AS began,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_customers
    FROM once
    GROUP BY customer_id
)
SELECT cohort_month, datediff('month', began, order_date)::INTEGER AS months_since,
       cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       100 * active_customers / cohort_customers AS retention_pct,
       coalesce(sum(net_amount), 0)::DOUBLE AS net_revenue
FROM once JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_customers
