-- All columns but error_timestamp, which is the time of the run.
SELECT 'clean' AS route, * FROM staging_customers
UNION ALL BY NAME
SELECT 'error' AS route, * RENAME (signup_date AS signup_text) FROM error_customers
