WITH increments (load_round, shipped_by) AS (
    VALUES
        (0, TIMESTAMPTZ '-infinity'),
        (1, TIMESTAMPTZ '2024-03-16 00:00:00+00'),
        (2, TIMESTAMPTZ '2024-04-01 00:00:00+00'),
        (3, TIMESTAMPTZ 'infinity')
),
applied AS (
    SELECT * FROM increments JOIN booking_changes ON exported_at < shipped_by
    QUALIFY row_number() OVER (
        PARTITION BY load_round, booking_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
raw AS (
    SELECT load_round, customer_id, hotel_id, price, booking_status
    FROM (FROM increments, bookings) ANTI JOIN applied USING (load_round, booking_id)
    UNION ALL
    SELECT load_round, customer_id, hotel_id, price, booking_status
    FROM applied
    WHERE change_type <> 'delete'
),
clean AS (
    FROM raw WHERE price IS NOT NULL AND booking_status <> 4
),
joined AS (
    FROM clean JOIN staging_customers USING (customer_id) JOIN staging_hotels USING (hotel_id)
),
counted AS (
    SELECT
        load_round,
        (SELECT count(*) FROM raw WHERE load_round = i.load_round) AS raw_rows,
        (SELECT count(*) FROM clean WHERE load_round = i.load_round) AS staging_rows,
        (
            SELECT count(*) FROM raw
            WHERE load_round = i.load_round
                AND (booking_status = 4 OR price IS NULL AND booking_status IS NOT NULL)
        ) AS error_rows,
        (SELECT count(*) FROM joined WHERE load_round = i.load_round) AS wide_rows,
        (
            SELECT count(*) FROM joined WHERE load_round = i.load_round AND booking_status = 1
        ) AS confirmed_rows
    FROM increments AS i
)
SELECT
    *,
    if(
        raw_rows > 0 AND 10 * staging_rows >= 9 * raw_rows AND 10 * error_rows <= raw_rows,
        'PASSED',
        'FAILED'
    ) AS slo
FROM counted
