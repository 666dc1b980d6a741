WITH counted (table_name, key_id, key_rows, booking_rows) AS (
    SELECT
        'customers', customer_id, count(*),
        (SELECT count(*) FROM staging_bookings AS b WHERE b.customer_id = c.customer_id)
    FROM staging_customers AS c
    GROUP BY customer_id
    UNION ALL
    SELECT
        'hotels', hotel_id, count(*),
        (SELECT count(*) FROM staging_bookings AS b WHERE b.hotel_id = h.hotel_id)
    FROM staging_hotels AS h
    GROUP BY hotel_id
)
SELECT *, booking_rows * (key_rows - 1) AS extra_rows
FROM counted
WHERE key_id IS NOT NULL AND key_rows > 1
