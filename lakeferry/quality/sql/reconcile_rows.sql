SELECT
    booking_id, customer_id, hotel_id, check_in, check_out, price, currency, booking_status,
    count(*) FILTER (edition = 'source') AS source_rows,
    count(*) FILTER (edition = 'mirror') AS target_rows,
    CASE
        WHEN target_rows = 0 THEN 'missing'
        WHEN source_rows = 0 THEN 'unexpected'
        WHEN target_rows < source_rows THEN 'fewer'
        ELSE 'more'
    END AS finding
FROM booking_editions
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
HAVING source_rows <> target_rows
