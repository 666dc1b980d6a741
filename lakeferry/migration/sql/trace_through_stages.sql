SELECT
    table_name,
    key_id,
    count(*) FILTER (stage = 'raw') AS raw_rows,
    count(*) FILTER (stage = 'staging') AS staging_rows,
    count(*) FILTER (stage = 'errors') AS error_rows,
    CASE
        WHEN staging_rows = raw_rows THEN 'staged'
        WHEN staging_rows > 0 THEN 'partly'
        WHEN error_rows > 0 THEN 'rejected'
        ELSE 'lost'
    END AS fate
FROM (
    SELECT 'hotels' AS table_name, 'raw' AS stage, hotel_id AS key_id FROM hotels
    UNION ALL SELECT 'hotels', 'staging', hotel_id FROM staging_hotels
    UNION ALL SELECT 'hotels', 'errors', hotel_id FROM error_hotels
    UNION ALL SELECT 'customers', 'raw', customer_id FROM customers
    UNION ALL SELECT 'customers', 'staging', customer_id FROM staging_customers
    UNION ALL SELECT 'customers', 'errors', customer_id FROM error_customers
    UNION ALL SELECT 'bookings', 'raw', booking_id FROM bookings
    UNION ALL SELECT 'bookings', 'staging', booking_id FROM staging_bookings
    UNION ALL SELECT 'bookings', 'errors', booking_id FROM error_bookings
)
GROUP BY table_name, key_id
