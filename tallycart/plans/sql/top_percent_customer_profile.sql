-- The top 5 percent of buyers by region and acquisition channel.
WITH buyers AS (
    SELECT customer_id, region, acquisition_chan AS acquisition_channel,
           sum(net_amount) AS spend, count(DISTINCT order_id) AS orders
    FROM shop_orders JOIN shop_customers USING (customer_id)
    GROUP BY ALL
),
best AS (
    SELECT * FROM buyers
    QUALIFY row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_id)
            <= ceil(count(*) OVER () / 20)
)
SELECT region, acquisition_channel,
       count(*) AS total_customers,
       sum(spend)::DOUBLE AS total_revenue,
       round(avg(spend)::DECIMAL(38, 9), 2)::DOUBLE AS average_customer_spend,
       round(avg(orders)::DECIMAL(38, 9), 2)::DOUBLE AS average_orders_per_customer,
       round((100 * sum(spend) / (SELECT nullif(sum(spend), 0) FROM buyers)
             )::DECIMAL(38, 9), 2)::DOUBLE AS revenue_share_pct
FROM best
GROUP BY region, acquisition_channel
