WITH spread AS (
    SELECT *, floor(epoch(changed_at) / 3600) - unnest(range(6)) AS first_hour
    FROM (SELECT DISTINCT * FROM booking_changes WHERE change_type <> 'delete')
)
SELECT
    to_timestamp(first_hour * 3600) AS window_start,
    to_timestamp((first_hour + 6) * 3600) AS window_end,
    count(*) AS source_rows,
    count(price) FILTER (booking_status <> 4) AS staging_rows,
    count(booking_status) FILTER (booking_status = 4 OR price IS NULL) AS error_rows,
    error_rows / source_rows AS error_rate,
    if(error_rate <= 0.1 AND staging_rows / source_rows >= 0.9, 'PASSED', 'FAILED') AS slo
FROM spread
GROUP BY first_hour
