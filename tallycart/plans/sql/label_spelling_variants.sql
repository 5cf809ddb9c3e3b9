-- The spellings that differ from the usual one only in case, outer spaces or Unicode form.
WITH labels(table_name, column_name, spelling) AS (
    SELECT 'shop_customers', unnest(['region', 'acquisition_channel']),
           unnest([region, acquisition_chan])
    FROM shop_customers
    UNION ALL
    SELECT 'shop_orders', unnest(['ab_variant', 'device', 'channel']),
           unnest([ab_variant, device, channel])
    FROM shop_orders
    UNION ALL
    SELECT 'shop_products', 'category', category FROM shop_products
    UNION ALL
    SELECT 'shop_marketing', 'channel', channel FROM shop_marketing
)
SELECT table_name, column_name, spelling, count(*) AS total_rows,
       first_value(spelling) OVER (
           PARTITION BY table_name, column_name, lower(nfc_normalize(trim(spelling, ' ')))
           ORDER BY count(*) DESC, spelling) AS usual_spelling
FROM labels
WHERE spelling IS NOT NULL
GROUP BY table_name, column_name, spelling
QUALIFY spelling <> usual_spelling
