-- All columns but error_timestamp, which is the time of the run.
SELECT 'clean' AS route, * FROM staging_hotels
UNION ALL BY NAME
SELECT 'error' AS route, * FROM error_hotels
