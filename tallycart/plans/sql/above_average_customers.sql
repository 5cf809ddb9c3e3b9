-- The customers who outspend the average one, and their share of revenue.
WITH spends AS (
    SELECT sum(net_amount) AS spend,
           spend * count(spend) OVER () > sum(spend) OVER () AS above
    FROM shop_orders
    GROUP BY customer_id
)
SELECT count(*) FILTER (above) AS above_average_customers,
       round(avg(spend)::DECIMAL(38, 9), 2)::DOUBLE AS average_customer_spend,
       (sum(spend) FILTER (above))::DOUBLE AS above_average_revenue,
       round((100 * above_average_revenue
              / nullif(sum(spend), 0))::DECIMAL(38, 9), 2)::DOUBLE AS revenue_share_pct
FROM spends
