-- Customer value beside campaign return, with the rank of each.
WITH buyers AS (
    SELECT customer_id, region, acquisition_chan AS acquisition_channel,
           sum(net_amount) AS spend, count(DISTINCT order_id) AS orders
    FROM shop_orders JOIN shop_customers USING (customer_id)
    GROUP BY ALL
),
won AS (
    SELECT acquisition_channel, count(*) AS total_customers,
           round(avg(spend)::DECIMAL(38, 9), 2)::DOUBLE AS average_customer_spend
    FROM buyers
    GROUP BY ALL
),
paid AS (
    SELECT channel, sum(budget)::DOUBLE AS total_budget,
           round((sum(attributed_reven)
                  / nullif(sum(budget), 0))::DECIMAL(38, 9), 2)::DOUBLE AS marketing_roi
    FROM shop_marketing
    GROUP BY ALL
)
SELECT coalesce(acquisition_channel, paid.channel) AS channel,
       total_customers, average_customer_spend, total_budget, marketing_roi,
       (rank() OVER (ORDER BY average_customer_spend DESC NULLS LAST))::INTEGER AS value_rank,
       (rank() OVER (ORDER BY marketing_roi DESC NULLS LAST))::INTEGER AS roi_rank
FROM won FULL JOIN paid ON acquisition_channel IS NOT DISTINCT FROM paid.channel
