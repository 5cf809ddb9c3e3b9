-- Each customer's discount segment.
SELECT customer_id,
       if(sum(discount_pct) > 20 * count(discount_pct),
          'High Discount (>20%)', 'Standard Discount (<=20%)') AS discount_segment,
       avg(discount_pct) AS average_discount_pct
FROM shop_orders
GROUP BY customer_id
