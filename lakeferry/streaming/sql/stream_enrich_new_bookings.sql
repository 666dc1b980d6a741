SELECT
    change_id, changed_at, booking_id, day AS check_in, price, currency,
    CASE booking_status WHEN 1 THEN 'CONFIRMED' WHEN 2 THEN 'CANCELLED' WHEN 3 THEN 'PENDING' END
        AS status_label,
    customer_id, email AS customer_email, hotel_id, city AS hotel_city
FROM (SELECT DISTINCT * FROM booking_changes)
JOIN staging_customers USING (customer_id)
JOIN staging_hotels USING (hotel_id)
LEFT JOIN valid_days ON text = check_in
WHERE change_type = 'insert' AND price IS NOT NULL AND booking_status <> 4
