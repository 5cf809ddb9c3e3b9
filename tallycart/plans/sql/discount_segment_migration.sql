-- Moves between discount segments from one year to the next.
WITH once AS (
    SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
years AS (
    SELECT customer_id, year(order_date)::INTEGER AS y, sum(net_amount) AS spend,
           if(sum(discount_pct) > 20 * count(discount_pct),
              'High Discount (>20%)', 'Standard Discount (<=20%)') AS segment
    FROM once
    GROUP BY ALL
)
SELECT a.y AS from_year, a.segment AS from_segment, coalesce(b.segment, 'Inactive') AS to_segment,
       count(*) AS total_customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY a.y, a.segment) AS share_pct,
       coalesce(sum(b.spend), 0)::DOUBLE AS next_year_revenue
FROM years a LEFT JOIN years b ON a.customer_id = b.customer_id AND a.y + 1 = b.y
WHERE a.y < (SELECT max(y) FROM years)
GROUP BY a.y, a.segment, b.segment
