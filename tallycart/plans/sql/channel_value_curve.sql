-- Conversion and revenue per signup within 60, 180 and 365 days.
WITH observed AS (
    SELECT * FROM (SELECT *, unnest([60, 180, 365]) AS horizon_days FROM shop_customers)
    WHERE signup_date >= (SELECT min(order_date) FROM shop_orders)
      AND signup_date + horizon_days <= (SELECT max(order_date) FROM shop_orders)
)
SELECT acquisition_chan AS acquisition_channel, horizon_days,
       count(DISTINCT c.customer_id) AS signups,
       count(DISTINCT o.customer_id) AS buyers,
       100 * buyers / signups AS conversion_pct,
       coalesce(sum(net_amount), 0)::DOUBLE AS net_revenue,
       net_revenue / signups AS revenue_per_signup
FROM observed c
LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o
       ON o.customer_id = c.customer_id AND order_date - signup_date BETWEEN 0 AND horizon_days
GROUP BY acquisition_chan, horizon_days
