-- The known customers who outspend the average one, per region.
WITH above AS (
    SELECT customer_id, sum(net_amount) AS spend
    FROM shop_orders
    GROUP BY customer_id
    QUALIFY spend * count(spend) OVER () > sum(spend) OVER ()
)
SELECT region, count(*) AS total_customers, sum(spend)::DOUBLE AS total_spend
FROM above JOIN shop_customers USING (customer_id)
GROUP BY ALL
