-- Where each order goes and why.
WITH judged AS (
    SELECT order_id,
           CASE WHEN order_date IS NULL THEN 'missing_date'
                WHEN net_amount IS NULL THEN 'missing_amount'
                WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN order_year IS DISTINCT FROM year(order_date)
                  OR order_month IS DISTINCT FROM month(order_date) THEN 'period_mismatch'
                WHEN discount_pct < 0 OR discount_pct > 100 THEN 'discount_range' END AS reason
    FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
)
SELECT order_id, count(*) AS copies, if(reason IS NULL, 'published', 'quarantined') AS status,
       reason
FROM judged
GROUP BY ALL
