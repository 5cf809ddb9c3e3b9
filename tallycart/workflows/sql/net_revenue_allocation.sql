-- Each order's net amount, split over its lines by the method of largest remainders.
WITH lines AS (
    SELECT *, (abs(coalesce(line_total, 0))::DECIMAL(38, 2) * 100)::HUGEINT AS size,
        (abs(net_amount)::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM (SELECT DISTINCT * FROM shop_orders WHERE net_amount IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT * FROM shop_order_items) USING (order_id)
), weighted AS (
    SELECT *, if(max(size) OVER (PARTITION BY order_id) = 0, 1, size) AS weight FROM lines
), shares AS (
    SELECT *, cents * weight // sum(weight) OVER (PARTITION BY order_id) AS share,
        cents * weight % sum(weight) OVER (PARTITION BY order_id) AS lost
    FROM weighted
), topped_up AS (
    SELECT *, share + (
        row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, item_id)
        <= cents - sum(share) OVER (PARTITION BY order_id)
    )::INTEGER AS allocated
    FROM shares
)
SELECT order_id, item_id, order_date, product_id, category, line_total,
    ((sign(net_amount) * allocated)::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS allocated_amount
FROM topped_up LEFT JOIN shop_products USING (product_id)
