-- Each report's source revenue against the revenue of the rows that its joins keep.
WITH known AS (SELECT * FROM shop_orders JOIN shop_customers USING (customer_id)),
test AS (
    SELECT * FROM shop_orders WHERE order_date >= DATE '2024-06-01' AND ab_variant IN ('A', 'B')
),
sold AS (SELECT * FROM shop_order_items JOIN shop_products USING (product_id)),
sums(reports, source, reported) AS (
    SELECT ['monthly_revenue', 'discount_segments'], sum(net_amount), sum(net_amount)
    FROM shop_orders
    UNION ALL
    SELECT ['revenue_by_region_year', 'customer_spend', 'customer_value_by_channel'],
           sum(net_amount), (SELECT sum(net_amount) FROM known)
    FROM shop_orders
    UNION ALL
    SELECT ['ab_test_overall'], sum(net_amount), sum(net_amount) FROM test
    UNION ALL
    SELECT ['ab_test_by_customer_type'], sum(net_amount),
           (SELECT sum(net_amount) FROM test JOIN shop_customers USING (customer_id))
    FROM test
    UNION ALL
    SELECT ['category_performance'], sum(line_total),
           (SELECT sum(line_total) FROM sold JOIN shop_orders USING (order_id))
    FROM shop_order_items
    UNION ALL
    SELECT ['order_line_dataset'], sum(line_total),
           (SELECT sum(line_total) FROM sold JOIN known USING (order_id))
    FROM shop_order_items
)
SELECT unnest(reports) AS report,
       coalesce(source, 0)::DOUBLE AS source_revenue,
       coalesce(reported, 0)::DOUBLE AS reported_revenue,
       (coalesce(reported, 0) - coalesce(source, 0))::DOUBLE AS difference
FROM sums
