-- Each customer's share of all revenue.
SELECT customer_id,
       100 * sum(net_amount) / nullif(sum(sum(net_amount)) OVER (), 0) AS revenue_share_pct
FROM shop_orders
GROUP BY customer_id
