-- Log revenue per region as a level for each month of the year plus one slope over time.
WITH observed AS (
    SELECT region, month(order_date)::INTEGER AS month_of_year,
           12 * year(order_date) + month(order_date) AS t, ln(greatest(sum(net_amount), 0.01)) AS y
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
    HAVING sum(net_amount) > 0
),
centred AS (
    SELECT *, t - avg(t) OVER (PARTITION BY region, month_of_year) AS dt FROM observed
),
sloped AS (
    SELECT *, sum(dt * y) OVER whole / nullif(sum(dt * dt) OVER whole, 0) AS slope
    FROM centred
    WINDOW whole AS (PARTITION BY region)
),
levels AS (
    SELECT region, month_of_year, slope, count(*) AS observations, avg(y - slope * t) AS level
    FROM sloped
    GROUP BY ALL
)
SELECT region, month_of_year, observations,
       exp(level - avg(level) OVER (PARTITION BY region)) AS seasonal_index,
       exp(12 * slope) AS annual_growth_factor
FROM levels
