SELECT *
FROM (SELECT DISTINCT * FROM staging_bookings WHERE booking_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY booking_id) = 1
