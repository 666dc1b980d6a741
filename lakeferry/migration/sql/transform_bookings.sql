-- All columns but error_timestamp, which is the time of the run.
SELECT 'clean' AS route, * FROM staging_bookings
UNION ALL BY NAME
SELECT 'error' AS route, * RENAME (check_in AS check_in_text, check_out AS check_out_text)
FROM error_bookings
