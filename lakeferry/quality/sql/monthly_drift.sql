WITH cells AS (
    SELECT
        date_trunc('month', in_day) AS month,
        unnest(['currency', 'booking_status', 'hotel_id']) AS column_name,
        unnest([currency, booking_status::VARCHAR, hotel_id::VARCHAR]) AS value
    FROM source_bookings
    WHERE in_day IS NOT NULL
),
counted AS (
    SELECT
        column_name, month, count(*) FILTER (is_own) AS own, count(*) FILTER (NOT is_own) AS prior
    FROM (
        SELECT *, true AS is_own FROM cells
        UNION ALL SELECT * REPLACE (month + INTERVAL 1 MONTH AS month), false FROM cells
    )
    GROUP BY column_name, month, value
),
totalled AS (
    SELECT *, sum(own) OVER months AS own_total, sum(prior) OVER months AS prior_total
    FROM counted
    WINDOW months AS (PARTITION BY column_name, month)
)
SELECT
    column_name,
    strftime(month, '%Y-%m') AS check_in_month,
    own_total::BIGINT AS row_count,
    prior_total::BIGINT AS previous_rows,
    sum(abs(own / own_total - prior / prior_total)) / 2 AS distance,
    count(*) FILTER (prior = 0) AS new_values
FROM totalled
WHERE own_total > 0 AND prior_total > 0
GROUP BY ALL
