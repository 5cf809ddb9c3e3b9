-- Buyers and their spend to date per acquisition channel.
WITH buyers AS (
    SELECT customer_id, region, acquisition_chan AS acquisition_channel,
           sum(net_amount) AS spend, count(DISTINCT order_id) AS orders
    FROM shop_orders JOIN shop_customers USING (customer_id)
    GROUP BY ALL
)
SELECT acquisition_channel,
       count(*) AS total_customers,
       round(avg(spend)::DECIMAL(38, 9), 2)::DOUBLE AS average_customer_spend,
       sum(spend)::DOUBLE AS total_customer_revenue,
       round(avg(orders)::DECIMAL(38, 9), 2)::DOUBLE AS average_orders_per_customer
FROM buyers
GROUP BY ALL
ORDER BY average_customer_spend DESC NULLS LAST, acquisition_channel NULLS FIRST
