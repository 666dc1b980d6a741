WITH one_sided (table_name, key_id, finding) AS (
    SELECT 'customers', customer_id, 'orphan' FROM bookings ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'customers', customer_id, 'unused' FROM customers ANTI JOIN bookings USING (customer_id)
    UNION ALL SELECT 'hotels', hotel_id, 'orphan' FROM bookings ANTI JOIN hotels USING (hotel_id)
    UNION ALL SELECT 'hotels', hotel_id, 'unused' FROM hotels ANTI JOIN bookings USING (hotel_id)
)
SELECT *, count(*) AS row_count FROM one_sided WHERE key_id IS NOT NULL GROUP BY ALL
