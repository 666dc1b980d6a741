WITH single AS (
    SELECT
        edition,
        booking_id,
        [
            customer_id::VARCHAR, hotel_id::VARCHAR, check_in, check_out,
            price::VARCHAR, currency, booking_status::VARCHAR
        ] AS cells
    FROM (SELECT DISTINCT * FROM booking_editions)
    QUALIFY count(*) OVER (PARTITION BY edition, booking_id) = 1
),
pairs AS (
    SELECT unnest(range(7)) AS position, unnest(s.cells) AS sent, unnest(t.cells) AS stored
    FROM single AS s JOIN single AS t USING (booking_id)
    WHERE s.edition = 'source' AND t.edition = 'mirror'
),
names AS (
    SELECT
        unnest(range(7)) AS position,
        unnest([
            'customer_id', 'hotel_id', 'check_in', 'check_out',
            'price', 'currency', 'booking_status'
        ]) AS column_name
)
SELECT
    column_name,
    count(pairs.position) AS compared_rows,
    count(sent) FILTER (stored IS NULL) AS lost_values,
    count(stored) FILTER (sent IS NULL) AS filled_values,
    count(*) FILTER (sent <> stored) AS changed_values,
    (compared_rows - lost_values - filled_values - changed_values) / nullif(compared_rows, 0)
        AS match_rate
FROM names LEFT JOIN pairs USING (position)
GROUP BY column_name
