-- Each campaign row's revenue per budget dollar.
SELECT campaign_id, channel,
       round((attributed_reven / nullif(budget, 0))::DECIMAL(38, 9), 2)::DOUBLE AS marketing_roi
FROM shop_marketing
