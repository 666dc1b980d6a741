WITH reasons (table_name, error_reason) AS (
    VALUES
        ('hotels', 'null_city'), ('hotels', 'invalid_star_rating'),
        ('customers', 'null_email'), ('customers', 'invalid_date_format'),
        ('bookings', 'invalid_status'), ('bookings', 'null_price')
),
errors (error_reason, id) AS (
    SELECT error_reason, hotel_id FROM error_hotels
    UNION ALL SELECT error_reason, customer_id FROM error_customers
    UNION ALL SELECT error_reason, booking_id FROM error_bookings
),
counted AS (
    SELECT reasons.*, count(errors.error_reason) AS error_rows, count(DISTINCT id) AS distinct_ids
    FROM reasons LEFT JOIN errors USING (error_reason)
    GROUP BY ALL
)
SELECT
    counted.*,
    error_rows / nullif(table_rows, 0) AS source_share,
    error_rows / nullif(sum(error_rows) OVER (PARTITION BY table_name), 0) AS error_share
FROM counted JOIN layer_sizes USING (table_name)
WHERE layer = 'raw'
