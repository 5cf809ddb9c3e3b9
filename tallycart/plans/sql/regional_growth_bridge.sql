-- Each region's yearly change by customers gained, lost, up and down.
WITH once AS (
    SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
spends AS (
    SELECT region, customer_id, year(order_date)::INTEGER AS y,
           coalesce(sum(net_amount), 0) AS spend
    FROM once JOIN shop_customers USING (customer_id)
    GROUP BY ALL
),
paired AS (
    SELECT coalesce(a.region, b.region) AS region, coalesce(a.y + 1, b.y) AS order_year,
           a.spend AS was, b.spend AS now
    FROM spends a FULL JOIN spends b ON a.customer_id = b.customer_id AND a.y + 1 = b.y
)
SELECT region, order_year,
       coalesce(sum(was), 0)::DOUBLE AS previous_revenue,
       coalesce(sum(now) FILTER (was IS NULL), 0)::DOUBLE AS gained_revenue,
       coalesce(sum(was) FILTER (now IS NULL), 0)::DOUBLE AS lost_revenue,
       coalesce(sum(now - was) FILTER (now > was), 0)::DOUBLE AS increase_revenue,
       coalesce(sum(was - now) FILTER (now < was), 0)::DOUBLE AS decrease_revenue,
       coalesce(sum(now), 0)::DOUBLE AS current_revenue
FROM paired
WHERE order_year > (SELECT min(y) FROM spends) AND order_year <= (SELECT max(y) FROM spends)
GROUP BY ALL
