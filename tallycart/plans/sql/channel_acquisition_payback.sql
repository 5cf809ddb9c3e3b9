-- Each channel's yearly budget against the customers it won that year.
WITH paid AS (
    SELECT channel, year(start_date)::INTEGER AS cohort_year, sum(budget) AS budget
    FROM (SELECT DISTINCT * FROM shop_marketing)
    GROUP BY ALL
),
won AS (
    SELECT acquisition_chan AS channel, year(signup_date)::INTEGER AS cohort_year,
           count(DISTINCT customer_id) AS accounts, sum(net_amount) AS revenue
    FROM shop_customers LEFT JOIN (SELECT DISTINCT * FROM shop_orders) USING (customer_id)
    GROUP BY ALL
)
SELECT channel, cohort_year,
       coalesce(budget, 0)::DOUBLE AS total_budget,
       coalesce(accounts, 0) AS signups,
       coalesce(revenue, 0)::DOUBLE AS customer_revenue,
       total_budget / nullif(signups, 0) AS cost_per_signup,
       customer_revenue / nullif(total_budget, 0) AS payback_multiple
FROM paid FULL JOIN won USING (channel, cohort_year)
WHERE channel IS NOT NULL AND cohort_year IS NOT NULL
