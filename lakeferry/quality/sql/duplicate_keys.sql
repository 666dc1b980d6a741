WITH counted (table_name, key_id, row_count, distinct_rows) AS (
    SELECT 'hotels', hotel_id, count(*), count(DISTINCT hotels) FROM hotels GROUP BY ALL
    UNION ALL
    SELECT 'customers', customer_id, count(*), count(DISTINCT customers) FROM customers GROUP BY ALL
    UNION ALL
    SELECT 'bookings', booking_id, count(*), count(DISTINCT bookings) FROM bookings GROUP BY ALL
)
SELECT *, if(distinct_rows = 1, 'copy', 'conflict') AS kind
FROM counted
WHERE key_id IS NOT NULL AND row_count > 1
