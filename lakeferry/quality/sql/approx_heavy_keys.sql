WITH ids AS (
    SELECT
        unnest(['hotel_id', 'customer_id']) AS column_name,
        unnest([hotel_id, customer_id]) AS key_id,
        (SELECT count(*) FROM bookings) AS total_rows
    FROM bookings
)
SELECT column_name, key_id, count(*) AS estimated_rows, total_rows
FROM ids
WHERE key_id IS NOT NULL
GROUP BY column_name, key_id, total_rows
HAVING count(*) * 500 >= total_rows
