-- All buyers ranked by spend, with running shares.
WITH buyers AS (
    SELECT customer_id, region, acquisition_chan AS acquisition_channel,
           sum(net_amount) AS spend, count(DISTINCT order_id) AS orders
    FROM shop_orders JOIN shop_customers USING (customer_id)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(coalesce(spend, 0)) OVER best AS running,
           sum(spend) OVER () AS total, count(*) OVER () AS everyone
    FROM buyers
    WINDOW best AS (ORDER BY spend DESC NULLS LAST, customer_id)
)
SELECT customer_id, spend::DOUBLE AS total_spend, place AS spend_rank,
       running::DOUBLE AS running_revenue,
       round((100 * running / nullif(total, 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS cumulative_revenue_pct,
       round((100 * place / everyone)::DECIMAL(38, 9), 2)::DOUBLE AS cumulative_customer_pct
FROM ranked
