-- Order value and return rate per sales channel and discount band.
SELECT channel AS sales_channel,
       CASE WHEN discount_pct > 100 THEN 'unknown'
            WHEN discount_pct > 30 THEN '30-100'
            WHEN discount_pct > 20 THEN '20-30'
            WHEN discount_pct > 10 THEN '10-20'
            WHEN discount_pct > 0 THEN '0-10'
            WHEN discount_pct = 0 THEN '0'
            ELSE 'unknown' END AS discount_band,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       sum(net_amount)::DOUBLE AS total_net_revenue,
       sum(net_amount) / count(*) AS average_order_value,
       100 * count(*) FILTER (is_returned = 1) / count(*) AS return_rate_pct
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY ALL
