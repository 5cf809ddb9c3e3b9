-- The catalogue in classes A, B and C by cumulative revenue.
WITH sales AS (
    SELECT product_id, coalesce(sum(line_total), 0) AS revenue
    FROM shop_products LEFT JOIN (SELECT DISTINCT * FROM shop_order_items) USING (product_id)
    GROUP BY ALL
),
ranked AS (
    SELECT product_id, row_number() OVER best AS place, sum(revenue) OVER best AS running,
           sum(revenue) OVER () AS total
    FROM sales
    WHERE revenue > 0
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue::DOUBLE AS total_revenue, place AS revenue_rank,
       100 * running / total AS cumulative_revenue_pct,
       CASE WHEN place IS NULL THEN 'No revenue'
            WHEN running - revenue < 0.80 * total THEN 'A'
            WHEN running - revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS product_class
FROM sales LEFT JOIN ranked USING (product_id)
