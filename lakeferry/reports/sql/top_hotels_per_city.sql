SELECT
    hotel_city,
    (row_number() OVER (PARTITION BY hotel_city ORDER BY nights DESC, hotel_id))::INTEGER
        AS city_rank,
    hotel_id, nights, booking_rows,
    nights / sum(nights) OVER (PARTITION BY hotel_city) AS city_share
FROM (
    SELECT hotel_city, hotel_id, sum(stay_duration)::BIGINT AS nights, count(*) AS booking_rows
    FROM confirmed_stays
    GROUP BY ALL
)
QUALIFY city_rank <= 3
