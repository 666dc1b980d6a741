WITH counted (layer, table_name, column_name, null_rows) AS (
    SELECT 'raw', 'hotels', 'city', count(*) - count(city) FROM hotels
    UNION ALL SELECT 'raw', 'customers', 'email', count(*) - count(email) FROM customers
    UNION ALL SELECT 'raw', 'bookings', 'price', count(*) - count(price) FROM bookings
    UNION ALL SELECT 'staging', 'hotels', 'city', count(*) - count(city) FROM staging_hotels
    UNION ALL SELECT 'staging', 'customers', 'email', count(*) - count(email) FROM staging_customers
    UNION ALL SELECT 'staging', 'bookings', 'price', count(*) - count(price) FROM staging_bookings
)
SELECT *, if(null_rows = 0, 'PASSED', 'FAILED') AS verdict FROM counted
