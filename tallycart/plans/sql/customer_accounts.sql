-- The customer table under its full column names.
SELECT customer_id, region, acquisition_chan AS acquisition_channel, signup_date
FROM shop_customers
