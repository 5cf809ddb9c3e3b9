-- Each region's share of its stored year's revenue.
SELECT order_year, region,
       round((100 * sum(net_amount) / nullif(sum(sum(net_amount)) OVER (PARTITION BY order_year), 0)
             )::DECIMAL(38, 9), 2)::DOUBLE AS revenue_share_pct
FROM shop_orders JOIN shop_customers USING (customer_id)
GROUP BY order_year, region
