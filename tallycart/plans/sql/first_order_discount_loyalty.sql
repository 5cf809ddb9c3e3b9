-- Repeat buying within 180 days, by the discount on the first order day.
WITH once AS (
    SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
aged AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS began, order_date - began AS age
    FROM once
),
followed AS (
    SELECT year(began)::INTEGER AS cohort_year,
           if(sum(discount_pct - 20) FILTER (age = 0) > 0,
              'High Discount (>20%)', 'Standard Discount (<=20%)') AS discount_segment,
           max(age) > 0 AS came_back,
           coalesce(sum(net_amount) FILTER (age > 0), 0) AS later
    FROM aged
    WHERE age <= 180 AND began + 180 <= (SELECT max(order_date) FROM shop_orders)
    GROUP BY customer_id, began
)
SELECT cohort_year, discount_segment, count(*) AS buyers,
       count(*) FILTER (came_back) AS repeat_buyers,
       100 * repeat_buyers / buyers AS repeat_pct,
       avg(later) AS later_revenue_per_buyer
FROM followed
GROUP BY cohort_year, discount_segment
