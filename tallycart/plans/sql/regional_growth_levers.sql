-- Each region's yearly change by buyers, orders per buyer and order value.
WITH years AS (
    SELECT region, year(order_date)::INTEGER AS y, count(DISTINCT customer_id) AS people,
           count(*) AS orders, coalesce(sum(net_amount), 0) AS revenue,
           orders / people AS frequency, revenue / orders AS order_value
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY region, y
)
SELECT b.region, b.y AS order_year, b.people AS buyers, b.orders AS total_orders,
       (b.revenue - a.revenue)::DOUBLE AS revenue_change,
       (b.people - a.people) * a.frequency * a.order_value AS buyer_effect,
       b.people * (b.frequency - a.frequency) * a.order_value AS frequency_effect,
       b.orders * (b.order_value - a.order_value) AS order_value_effect
FROM years a JOIN years b ON a.region IS NOT DISTINCT FROM b.region AND a.y + 1 = b.y
