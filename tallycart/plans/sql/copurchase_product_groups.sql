-- Groups of strongly linked products, by transitive closure.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM baskets),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
),
linked AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM pairs
    WHERE pair_orders >= 3 AND 20 * pair_orders >= greatest(orders_a, orders_b)
),
reach AS (
    SELECT product_id, other FROM linked
    UNION
    SELECT reach.product_id, linked.other FROM reach JOIN linked ON reach.other = linked.product_id
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.product_id = reach.product_id) AS links
FROM reach
GROUP BY product_id
