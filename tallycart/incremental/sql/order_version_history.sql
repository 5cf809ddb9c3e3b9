-- Every state in which an order existed, with the UTC times at which it began and ended.
WITH events AS (
    SELECT DISTINCT NULL::TIMESTAMP AS made, true AS present, * FROM shop_orders
    UNION ALL
    SELECT make_timestamp(epoch_us(changed_at)), op <> 'delete',
        * EXCLUDE (change_id, op, changed_at, received_at)
    FROM shop_order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY change_id DESC) = 1
), states AS (
    SELECT *, CASE WHEN present THEN row(
        customer_id, order_date, order_year, order_month, net_amount, discount_pct, is_returned,
        ab_variant, device, channel
    ) END AS state
    FROM events
), altering AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY made NULLS FIRST)
)
SELECT order_id, (sum(present::INTEGER) OVER in_time)::INTEGER AS version, made AS valid_from,
    lead(made) OVER in_time AS valid_to, * EXCLUDE (order_id, made, present, state)
FROM altering
WINDOW in_time AS (PARTITION BY order_id ORDER BY made NULLS FIRST)
QUALIFY present
