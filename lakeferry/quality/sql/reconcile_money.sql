WITH amounts (place, currency, price) AS (
    SELECT 'source', currency, price FROM bookings
    UNION ALL SELECT 'error', currency, price FROM bookings WHERE booking_status = 4
    UNION ALL SELECT 'unrouted', currency, price FROM bookings WHERE booking_status IS NULL
    UNION ALL SELECT 'staging', currency, price FROM staging_bookings
    UNION ALL SELECT 'wide', currency, price FROM wide
    UNION ALL
    SELECT 'dropped', currency, price
    FROM staging_bookings ANTI JOIN wide USING (customer_id, hotel_id)
)
SELECT
    currency,
    coalesce(sum(price) FILTER (place = 'source'), 0) AS source_amount,
    coalesce(sum(price) FILTER (place = 'error'), 0) AS error_amount,
    coalesce(sum(price) FILTER (place = 'unrouted'), 0) AS unrouted_amount,
    coalesce(sum(price) FILTER (place = 'staging'), 0) AS staging_amount,
    coalesce(sum(price) FILTER (place = 'dropped'), 0) AS dropped_amount,
    coalesce(sum(price) FILTER (place = 'wide'), 0) AS wide_amount
FROM amounts
GROUP BY currency
