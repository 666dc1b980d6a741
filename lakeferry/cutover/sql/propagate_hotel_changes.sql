WITH clean AS (
    FROM hotel_snapshots WHERE city IS NOT NULL AND star_rating <> 0
),
days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS day_before
    FROM (SELECT DISTINCT snapshot_date FROM hotel_snapshots)
),
contents AS (
    SELECT
        hotel_id,
        snapshot_date,
        list_sort(list({'n': name, 'c': city, 'k': country_code, 's': star_rating})) AS content
    FROM clean
    GROUP BY ALL
),
refreshes AS (
    SELECT later.hotel_id, max(later.snapshot_date) AS refreshed_on
    FROM contents AS later
    JOIN days USING (snapshot_date)
    LEFT JOIN contents AS earlier
        ON earlier.hotel_id = later.hotel_id AND earlier.snapshot_date = day_before
    WHERE later.content IS DISTINCT FROM earlier.content
    GROUP BY ALL
)
SELECT
    booking_id, customer_id, hotel_id, h.name AS hotel_name, h.city AS hotel_city,
    try_cast(h.country_code AS INTEGER) AS hotel_country_code, h.star_rating AS hotel_star_rating,
    refreshed_on
FROM staging_bookings
JOIN staging_customers USING (customer_id)
JOIN clean AS h USING (hotel_id)
JOIN refreshes USING (hotel_id)
WHERE h.snapshot_date = (SELECT max(snapshot_date) FROM days)
