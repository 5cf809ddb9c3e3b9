-- Twenty checks of the source tables.
WITH checked AS (
    SELECT 'shop_orders' AS table_name, count(*) AS total_rows,
           count(*) - count(DISTINCT order_id) AS repeated_id,
           count(*) - count(c.customer_id) AS unknown_customer,
           count(*) - count(order_date) AS missing_date,
           count(*) - count(net_amount) AS missing_amount,
           count(order_date) FILTER (order_year IS DISTINCT FROM year(order_date)
               OR order_month IS DISTINCT FROM month(order_date)) AS period_mismatch,
           count(*) FILTER (discount_pct < 0 OR discount_pct > 100) AS discount_range,
           count(*) FILTER (is_returned IS NULL OR is_returned NOT IN (0, 1)) AS return_flag,
           count(*) FILTER (order_date < signup_date) AS before_signup,
           (SELECT count(*) FROM shop_orders ANTI JOIN shop_order_items USING (order_id))
               AS no_lines
    FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
    UNION ALL BY NAME
    SELECT 'shop_order_items' AS table_name, count(*) AS total_rows,
           count(*) - count(DISTINCT item_id) AS repeated_id,
           (SELECT count(*) FROM shop_order_items ANTI JOIN shop_orders USING (order_id))
               AS unknown_order,
           (SELECT count(*) FROM shop_order_items ANTI JOIN shop_products USING (product_id))
               AS unknown_product,
           count(*) - count(line_total) AS missing_amount
    FROM shop_order_items
    UNION ALL BY NAME
    SELECT 'shop_customers' AS table_name, count(*) AS total_rows,
           count(*) - count(region) AS missing_region,
           count(*) - count(acquisition_chan) AS missing_channel,
           count(*) - count(signup_date) AS missing_date
    FROM shop_customers
    UNION ALL BY NAME
    SELECT 'shop_products' AS table_name, count(*) AS total_rows,
           count(*) - count(category) AS missing_category,
           count(*) - count(margin_pct) AS missing_margin
    FROM shop_products
    UNION ALL BY NAME
    SELECT 'shop_marketing' AS table_name, count(*) AS total_rows,
           count(*) - count(DISTINCT campaign_id) AS repeated_id,
           count(*) - count(budget) AS missing_budget
    FROM shop_marketing
)
SELECT table_name, check_name, total_rows, failed_rows
FROM checked UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
