SELECT b.booking_id, b.hotel_id, b.check_in, known.*
FROM staging_bookings AS b
LEFT JOIN LATERAL (
    SELECT snapshot_date, city AS hotel_city, star_rating AS hotel_star_rating
    FROM hotel_snapshots AS s
    WHERE s.hotel_id = b.hotel_id AND s.snapshot_date <= b.check_in
    ORDER BY snapshot_date DESC, star_rating DESC, city DESC
    LIMIT 1
) AS known ON true
