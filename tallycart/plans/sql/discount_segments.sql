-- Customers whose mean discount exceeds 20 percent, against the others.
WITH habits AS (
    SELECT if(sum(discount_pct) > 20 * count(discount_pct),
              'High Discount (>20%)', 'Standard Discount (<=20%)') AS discount_segment,
           avg(discount_pct) AS discount,
           count(DISTINCT order_id) AS orders,
           sum(net_amount) AS spend
    FROM shop_orders
    GROUP BY customer_id
)
SELECT discount_segment,
       count(*) AS total_customers,
       round(avg(discount)::DECIMAL(38, 9), 2)::DOUBLE AS average_discount_pct,
       round(avg(orders)::DECIMAL(38, 9), 2)::DOUBLE AS average_orders_per_customer,
       round(avg(spend)::DECIMAL(38, 9), 2)::DOUBLE AS average_customer_spend,
       sum(spend)::DOUBLE AS total_revenue,
       round((sum(spend) / sum(orders))::DECIMAL(38, 9), 2)::DOUBLE AS average_order_value
FROM habits
GROUP BY discount_segment
ORDER BY average_discount_pct NULLS FIRST, discount_segment DESC
