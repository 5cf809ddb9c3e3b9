-- One profile per account.
WITH once AS (SELECT DISTINCT * FROM shop_orders),
favourites AS (
    SELECT customer_id, category
    FROM (SELECT DISTINCT * FROM shop_order_items)
    JOIN shop_products USING (product_id)
    JOIN once USING (order_id)
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sum(coalesce(line_total, 0)) DESC, category) = 1
)
SELECT customer_id, region, acquisition_chan AS acquisition_channel,
       count(order_id) AS total_orders,
       count(*) FILTER (is_returned = 1) AS returned_orders,
       coalesce(sum(net_amount), 0)::DOUBLE AS total_spend,
       avg(discount_pct) AS average_discount_pct,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       category AS top_category
FROM shop_customers LEFT JOIN once USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY ALL
