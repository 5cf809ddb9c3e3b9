-- Each customer's first and last month with an order.
SELECT customer_id,
       min(strftime(order_date, '%Y-%m')) AS first_month,
       max(strftime(order_date, '%Y-%m')) AS last_month
FROM shop_orders
GROUP BY ALL
