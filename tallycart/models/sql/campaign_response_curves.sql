-- The least-squares line through log revenue against log budget, per channel.
WITH logs AS (
    SELECT DISTINCT *, ln(budget) AS x, ln(attributed_reven) AS y
    FROM shop_marketing
    WHERE budget > 0 AND attributed_reven > 0
)
SELECT channel, count(*) AS campaigns, sum(attributed_reven) / sum(budget) AS average_roi,
       if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS elasticity,
       avg(y) - elasticity * avg(x) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, pow(corr(x, y), 2), NULL) AS r_squared,
       elasticity * average_roi AS marginal_roi
FROM logs
GROUP BY channel
