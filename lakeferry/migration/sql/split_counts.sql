WITH counted (table_name, input_rows, clean_rows, error_rows, rejected_rows) AS (
    SELECT
        'hotels', count(*),
        (SELECT count(*) FROM staging_hotels), (SELECT count(*) FROM error_hotels),
        count(*) FILTER (city IS NULL OR star_rating = 0)
    FROM hotels
    UNION ALL
    SELECT
        'customers', count(*),
        (SELECT count(*) FROM staging_customers), (SELECT count(*) FROM error_customers),
        count(*) FILTER (email IS NULL OR signup_date IS NOT NULL AND signup_day IS NULL)
    FROM dated_customers
    UNION ALL
    SELECT
        'bookings', count(*), count(*) FILTER (is_clean), count(error_reason), count(error_reason)
    FROM source_bookings
)
SELECT *, input_rows - clean_rows - rejected_rows AS unrouted_rows FROM counted
