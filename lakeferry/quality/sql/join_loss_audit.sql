SELECT
    booking_id, customer_id, hotel_id,
    CASE
        WHEN customer_id IS NULL THEN 'null_id'
        WHEN customer_id IN (SELECT customer_id FROM staging_customers) THEN 'ok'
        WHEN customer_id IN (SELECT customer_id FROM customers) THEN 'not_clean'
        ELSE 'absent'
    END AS customer_state,
    CASE
        WHEN hotel_id IS NULL THEN 'null_id'
        WHEN hotel_id IN (SELECT hotel_id FROM staging_hotels) THEN 'ok'
        WHEN hotel_id IN (SELECT hotel_id FROM hotels) THEN 'not_clean'
        ELSE 'absent'
    END AS hotel_state
FROM staging_bookings AS b
WHERE NOT EXISTS (FROM staging_customers AS c WHERE c.customer_id = b.customer_id)
    OR NOT EXISTS (FROM staging_hotels AS h WHERE h.hotel_id = b.hotel_id)
