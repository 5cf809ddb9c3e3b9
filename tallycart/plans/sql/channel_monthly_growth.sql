-- Each sales channel's monthly revenue against its preceding month with orders.
WITH months AS (
    SELECT channel, strftime(order_date, '%Y-%m') AS year_month, sum(net_amount) AS revenue,
           lag(revenue) OVER (PARTITION BY channel ORDER BY year_month) AS previous
    FROM shop_orders
    WHERE order_date IS NOT NULL
    GROUP BY channel, year_month
)
SELECT channel AS sales_channel, year_month, revenue::DOUBLE AS total_net_revenue,
       round((100 * (revenue - previous)
              / nullif(previous, 0))::DECIMAL(38, 9), 2)::DOUBLE AS growth_pct
FROM months
