-- All campaign rows by budget.
SELECT campaign_id, channel, budget
FROM shop_marketing
ORDER BY budget DESC NULLS LAST, campaign_id
