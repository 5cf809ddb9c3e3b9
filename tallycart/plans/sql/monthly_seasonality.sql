-- Each month's share and rank in its year, and its change on the year before.
WITH months AS (
    SELECT year(order_date)::INTEGER AS y, month(order_date)::INTEGER AS m,
           sum(net_amount) AS revenue
    FROM shop_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT now.y AS order_year, now.m AS order_month, now.revenue::DOUBLE AS total_net_revenue,
       round((100 * now.revenue / nullif(sum(now.revenue) OVER (PARTITION BY now.y), 0)
             )::DECIMAL(38, 9), 2)::DOUBLE AS share_of_year_pct,
       (rank() OVER (PARTITION BY now.y ORDER BY now.revenue DESC NULLS LAST))::INTEGER
           AS rank_in_year,
       round((100 * (now.revenue - earlier.revenue)
              / nullif(earlier.revenue, 0))::DECIMAL(38, 9), 2)::DOUBLE AS same_month_yoy_pct
FROM months now LEFT JOIN months earlier ON earlier.y = now.y - 1 AND earlier.m = now.m
