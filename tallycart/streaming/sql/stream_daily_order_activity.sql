-- The changes of the whole feed by UTC day, each counted once.
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day,
       count(*) AS changes,
       count(*) FILTER (op = 'insert') AS inserts,
       count(*) FILTER (op = 'update') AS updates,
       count(*) FILTER (op = 'delete') AS deletes,
       coalesce(sum(net_amount) FILTER (op = 'insert'), 0)::DOUBLE AS inserted_revenue,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_changes
FROM (SELECT DISTINCT * FROM shop_order_feed)
GROUP BY ALL
