-- Sets of two to four products in at least five baskets, grown one product at a time.
WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
singles AS (SELECT order_id, [product_id] FROM baskets),
twos AS (
    SELECT s.order_id, list_append(items, product_id) AS bundle
    FROM singles s(order_id, items)
    JOIN baskets b ON s.order_id = b.order_id AND product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle) >= 5
),
threes AS (
    SELECT s.order_id, list_append(items, product_id) AS bundle
    FROM twos s(order_id, items)
    JOIN baskets b ON s.order_id = b.order_id AND product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle) >= 5
),
fours AS (
    SELECT s.order_id, list_append(items, product_id) AS bundle
    FROM threes s(order_id, items)
    JOIN baskets b ON s.order_id = b.order_id AND product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle) >= 5
)
SELECT bundle[1] AS product_1, bundle[2] AS product_2, bundle[3] AS product_3,
       bundle[4] AS product_4, len(bundle)::INTEGER AS bundle_size, count(*) AS total_orders,
       100 * count(*) / (SELECT count(DISTINCT order_id) FROM baskets) AS support_pct
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY bundle
