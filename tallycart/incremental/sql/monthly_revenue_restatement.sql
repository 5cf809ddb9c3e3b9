-- Monthly totals before and after the feed, each computed from scratch.
WITH winners AS (
    SELECT * FROM shop_order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
current_orders AS (
    SELECT DISTINCT * FROM shop_orders ANTI JOIN winners USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM winners WHERE op <> 'delete'
),
states AS (
    SELECT DISTINCT *, false AS restated FROM shop_orders
    UNION ALL
    SELECT *, true FROM current_orders
)
SELECT strftime(order_date, '%Y-%m') AS year_month,
       count(*) FILTER (NOT restated) AS orders_before,
       count(*) FILTER (restated) AS orders_after,
       coalesce(sum(net_amount) FILTER (NOT restated), 0)::DOUBLE AS revenue_before,
       coalesce(sum(net_amount) FILTER (restated), 0)::DOUBLE AS revenue_after,
       coalesce(sum(if(restated, net_amount, -net_amount)), 0)::DOUBLE AS revenue_change
FROM states
GROUP BY ALL
