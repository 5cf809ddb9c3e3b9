-- Budget, attributed revenue and their ratio per marketing channel.
SELECT channel,
       sum(budget)::DOUBLE AS total_budget,
       sum(attributed_reven)::DOUBLE AS total_attributed_revenue,
       round((total_attributed_revenue
              / nullif(total_budget, 0))::DECIMAL(38, 9), 2)::DOUBLE AS marketing_roi
FROM shop_marketing
GROUP BY channel
ORDER BY marketing_roi DESC NULLS LAST, channel NULLS FIRST
