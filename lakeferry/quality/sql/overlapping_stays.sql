WITH stays AS (
    SELECT DISTINCT booking_id, customer_id, check_in, check_out
    FROM staging_bookings
    WHERE status_label = 'CONFIRMED' AND booking_id IS NOT NULL AND stay_duration BETWEEN 1 AND 365
)
SELECT stay.*, count(*) - 1 AS overlap_count
FROM stays AS stay
JOIN stays AS other
    ON other.customer_id = stay.customer_id
    AND other.check_in < stay.check_out AND stay.check_in < other.check_out
GROUP BY ALL
HAVING count(*) > 1
