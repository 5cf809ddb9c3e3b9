-- Returned orders and their revenue per month.
SELECT strftime(order_date, '%Y-%m') AS year_month,
       count(DISTINCT order_id) FILTER (is_returned = 1) AS returned_orders,
       (sum(net_amount) FILTER (is_returned = 1))::DOUBLE AS returned_revenue
FROM shop_orders
GROUP BY ALL
