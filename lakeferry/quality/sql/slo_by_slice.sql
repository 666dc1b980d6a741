WITH sliced AS (
    SELECT
        *,
        unnest(['month', 'hotel', 'currency']) AS slice_by,
        unnest([in_month, hotel_id::VARCHAR, currency]) AS slice_value
    FROM source_bookings
)
SELECT
    slice_by, slice_value,
    count(*) AS source_rows,
    count(*) FILTER (is_clean) AS staging_rows,
    count(error_reason) AS error_rows,
    staging_rows / source_rows AS row_ratio,
    error_rows / source_rows AS error_rate,
    if(row_ratio >= 0.9 AND error_rate <= 0.1, 'PASSED', 'FAILED') AS slo
FROM sliced
GROUP BY slice_by, slice_value
