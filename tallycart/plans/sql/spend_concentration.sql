-- Concentration of spend per region; the Gini coefficient comes from the area under the Lorenz
-- curve.
WITH spends AS (
    SELECT region, customer_id, sum(net_amount) AS spend
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)
    GROUP BY ALL
    HAVING spend > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(spend) OVER best AS running,
           count(*) OVER (PARTITION BY region) AS n, sum(spend) OVER (PARTITION BY region) AS total
    FROM spends
    WINDOW best AS (PARTITION BY region ORDER BY spend DESC, customer_id)
)
SELECT region, n AS buyers, total::DOUBLE AS total_revenue,
       (sum(2 * running - spend) - n * total) / (n * total) AS gini,
       min(place) FILTER (5 * running >= 4 * total) AS buyers_for_80_pct,
       100 * sum(spend) FILTER (place <= ceil(n / 20)) / total AS top_5_pct_share
FROM ranked
GROUP BY region, n, total
