-- New accounts per month.
SELECT strftime(signup_date, '%Y-%m') AS year_month, count(*) AS signups
FROM shop_customers
GROUP BY ALL
