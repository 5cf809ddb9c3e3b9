-- The totals that the monthly trend has to add up to.
SELECT count(DISTINCT coalesce(strftime(order_date, '%Y-%m'), 'undated')) AS total_months,
       sum(net_amount)::DOUBLE AS total_net_revenue,
       nullif(count(DISTINCT order_id), 0) AS total_orders,
       strftime(min(order_date), '%Y-%m') AS first_month,
       strftime(max(order_date), '%Y-%m') AS last_month
FROM shop_orders
