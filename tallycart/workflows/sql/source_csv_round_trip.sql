-- Rows, nulls, distinct values and characters of every source column, with empty text as null.
WITH cells AS (
    SELECT 'customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'marketing' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_marketing)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'customers' AS table_name, * FROM (DESCRIBE shop_customers)
    UNION ALL
    SELECT 'orders' AS table_name, * FROM (DESCRIBE shop_orders)
    UNION ALL
    SELECT 'order_items' AS table_name, * FROM (DESCRIBE shop_order_items)
    UNION ALL
    SELECT 'products' AS table_name, * FROM (DESCRIBE shop_products)
    UNION ALL
    SELECT 'marketing' AS table_name, * FROM (DESCRIBE shop_marketing)
)
SELECT table_name,
    CASE declared.column_name
        WHEN 'acquisition_chan' THEN 'acquisition_channel'
        WHEN 'attributed_reven' THEN 'attributed_revenue'
        ELSE declared.column_name
    END AS column_name,
    count(cells.column_name) AS total_rows,
    count(cells.column_name) - count(nullif(cell, '')) AS null_values,
    count(DISTINCT nullif(cell, '')) AS distinct_values,
    if(column_type = 'VARCHAR', coalesce(sum(length(cell)), 0), NULL)::BIGINT AS total_characters
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, declared.column_name, column_type
