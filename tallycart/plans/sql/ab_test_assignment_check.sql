-- Stray assignments and the evenness of the split.
WITH once AS (SELECT DISTINCT *, order_date >= DATE '2024-06-01' AS running FROM shop_orders),
exposure AS (
    SELECT min(ab_variant) || max(ab_variant) AS seen
    FROM once
    WHERE running AND ab_variant IN ('A', 'B') AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT (SELECT count(*) FROM once WHERE NOT running AND ab_variant IN ('A', 'B')) AS early_orders,
       (SELECT count(*) FROM once WHERE running AND ab_variant IS NULL) AS unassigned_orders,
       (SELECT count(*) FROM once WHERE running AND ab_variant NOT IN ('A', 'B')) AS stray_orders,
       count(*) FILTER (seen = 'AA') AS customers_a,
       count(*) FILTER (seen = 'BB') AS customers_b,
       count(*) FILTER (seen = 'AB') AS customers_both,
       pow(customers_a - customers_b, 2) / nullif(customers_a + customers_b, 0) AS chi_square,
       coalesce(chi_square > 10.83, false) AS uneven_split
FROM exposure
