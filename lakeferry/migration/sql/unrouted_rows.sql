SELECT 'hotels' AS table_name, hotel_id AS row_id, 'star_rating' AS null_column
FROM hotels
WHERE city IS NOT NULL AND star_rating IS NULL
UNION ALL
SELECT 'customers', customer_id, 'signup_date'
FROM customers
WHERE email IS NOT NULL AND signup_date IS NULL
UNION ALL
SELECT 'bookings', booking_id, 'booking_status' FROM bookings WHERE booking_status IS NULL
