-- The customers who outspend the average one.
WITH above AS (
    SELECT customer_id, sum(net_amount) AS spend
    FROM shop_orders
    GROUP BY customer_id
    QUALIFY spend * count(spend) OVER () > sum(spend) OVER ()
)
SELECT customer_id, spend::DOUBLE AS total_spend FROM above
