-- Each region's yearly revenue against its preceding year with orders.
WITH years AS (
    SELECT region, order_year, sum(net_amount) AS revenue,
           lag(revenue) OVER (PARTITION BY region ORDER BY order_year NULLS FIRST) AS previous
    FROM shop_orders JOIN shop_customers USING (customer_id)
    GROUP BY region, order_year
)
SELECT region, order_year,
       revenue::DOUBLE AS total_net_revenue,
       previous::DOUBLE AS previous_year_revenue,
       round((100 * (revenue - previous)
              / nullif(previous, 0))::DECIMAL(38, 9), 2)::DOUBLE AS yoy_growth_pct
FROM years
ORDER BY region NULLS FIRST, order_year NULLS FIRST
