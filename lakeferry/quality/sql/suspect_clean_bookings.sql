WITH signups AS (
    SELECT customer_id, min(signup_day) AS signup_day FROM dated_customers GROUP BY customer_id
)
SELECT
    booking_id,
    unnest(list_distinct([
        CASE WHEN booking_status NOT IN (1, 2, 3) THEN 'unknown_status' END,
        CASE WHEN in_day IS NULL OR out_day IS NULL THEN 'bad_date' END,
        CASE WHEN nights NOT BETWEEN 1 AND 365 THEN 'bad_stay' END,
        CASE WHEN price <= 0 OR NOT isfinite(price) THEN 'bad_price' END,
        CASE WHEN currency IN ('USD', 'EUR', 'GBP', 'JPY', 'AUD')
            THEN NULL ELSE 'unknown_currency' END,
        CASE WHEN in_day < signup_day THEN 'before_signup' END
    ])) AS finding
FROM source_bookings LEFT JOIN signups USING (customer_id)
WHERE is_clean
