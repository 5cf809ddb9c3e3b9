-- The ten highest-earning products of each category.
WITH sales AS (
    SELECT category, product_id, product_name, coalesce(sum(line_total), 0) AS revenue,
           count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (is_returned = 1) AS returned
    FROM (SELECT DISTINCT * FROM shop_order_items)
    JOIN shop_products USING (product_id)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    GROUP BY ALL
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INTEGER
           AS revenue_rank,
       product_id, product_name, revenue::DOUBLE AS total_revenue, orders AS total_orders,
       100 * returned / orders AS return_rate_pct,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS category_share_pct
FROM sales
QUALIFY revenue_rank <= 10
