-- Spend and orders of every known buyer.
SELECT customer_id, region, acquisition_chan AS acquisition_channel,
       sum(net_amount)::DOUBLE AS total_spend,
       count(DISTINCT order_id) AS total_orders
FROM shop_orders JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY total_spend DESC NULLS LAST, customer_id
