-- Each campaign row's revenue beyond its budget.
SELECT campaign_id, channel AS marketing_channel, budget, attributed_reven AS attributed_revenue,
       (attributed_reven - budget)::DOUBLE AS net_return
FROM shop_marketing
