-- Mean discount and mean amount per sales channel.
SELECT channel AS sales_channel,
       round(avg(discount_pct)::DECIMAL(38, 9), 2)::DOUBLE AS average_discount_pct,
       round(avg(net_amount)::DECIMAL(38, 9), 2)::DOUBLE AS average_amount
FROM shop_orders
GROUP BY ALL
