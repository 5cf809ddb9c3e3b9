-- Variant B against A, overall and per customer type.
WITH test AS (
    SELECT * FROM shop_orders WHERE order_date >= DATE '2024-06-01' AND ab_variant IN ('A', 'B')
),
segmented AS (
    SELECT 'Overall' AS segment, test.* FROM test
    UNION ALL
    SELECT if(order_date - signup_date BETWEEN 0 AND 60, 'New', 'Repeat'), test.*
    FROM test JOIN shop_customers USING (customer_id)
),
sides AS (
    SELECT segment,
           count(DISTINCT order_id) FILTER (ab_variant = 'A') AS orders_a,
           count(DISTINCT order_id) FILTER (ab_variant = 'B') AS orders_b,
           avg(net_amount) FILTER (ab_variant = 'A') AS a,
           avg(net_amount) FILTER (ab_variant = 'B') AS b
    FROM segmented
    GROUP BY segment
)
SELECT segment, orders_a, orders_b,
       round(a::DECIMAL(38, 9), 2)::DOUBLE AS aov_a,
       round(b::DECIMAL(38, 9), 2)::DOUBLE AS aov_b,
       round((b - a)::DECIMAL(38, 9), 2)::DOUBLE AS aov_difference,
       round((100 * (b - a) / nullif(a, 0))::DECIMAL(38, 9), 2)::DOUBLE AS aov_uplift_pct
FROM sides
