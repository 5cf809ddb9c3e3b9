-- The accounts that have ordered, for every region that has accounts.
SELECT region, count(*) FILTER (customer_id IN (SELECT customer_id FROM shop_orders)) AS buyers
FROM shop_customers
GROUP BY region
