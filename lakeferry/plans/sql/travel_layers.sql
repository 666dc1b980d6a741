-- The warehouse layers of the travel tables, for the cross-checks to build on.
WITH valid_days AS (
    SELECT text, day, strftime(day, '%Y-%m') AS month
    FROM (
        SELECT text, try_strptime(text, '%Y%m%d')::DATE AS day
        FROM (
            SELECT signup_date AS text FROM customers
            UNION SELECT unnest([check_in, check_out]) FROM bookings
            UNION SELECT unnest([check_in, check_out]) FROM bookings_mirror
            UNION SELECT unnest([check_in, check_out]) FROM booking_changes
        )
        WHERE regexp_full_match(text, '[0-9]{8}') AND text >= '0001'
    )
    WHERE day IS NOT NULL
),
last_changes AS (
    SELECT * FROM booking_changes
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged_bookings AS (
    SELECT * FROM bookings ANTI JOIN last_changes USING (booking_id)
    UNION ALL
    SELECT booking_id, customer_id, hotel_id, check_in, check_out, price, currency, booking_status
    FROM last_changes
    WHERE change_type <> 'delete'
),
booking_editions AS (
    SELECT
        b.*,
        arrival.day AS in_day,
        departure.day AS out_day,
        arrival.month AS in_month,
        (departure.day - arrival.day)::INTEGER AS nights,
        CASE booking_status
            WHEN 1 THEN 'CONFIRMED' WHEN 2 THEN 'CANCELLED'
            WHEN 3 THEN 'PENDING' WHEN 4 THEN 'INVALID'
        END AS status_label,
        coalesce(price IS NOT NULL AND booking_status <> 4, false) AS is_clean,
        CASE
            WHEN booking_status = 4 THEN 'invalid_status'
            WHEN price IS NULL AND booking_status <> 4 THEN 'null_price'
        END AS error_reason
    FROM (
        SELECT 'source' AS edition, * FROM bookings
        UNION ALL SELECT 'mirror', * FROM bookings_mirror
        UNION ALL SELECT 'merged', * FROM merged_bookings
    ) AS b
    LEFT JOIN valid_days AS arrival ON arrival.text = b.check_in
    LEFT JOIN valid_days AS departure ON departure.text = b.check_out
),
source_bookings AS (
    SELECT * FROM booking_editions WHERE edition = 'source'
),
dated_customers AS (
    SELECT customers.*, day AS signup_day
    FROM customers LEFT JOIN valid_days ON text = signup_date
),
staging_hotels AS (
    SELECT * REPLACE (try_cast(country_code AS INTEGER) AS country_code)
    FROM hotels
    WHERE city IS NOT NULL AND star_rating <> 0
),
staging_customers AS (
    SELECT customer_id, name, email, signup_day AS signup_date
    FROM dated_customers
    WHERE email IS NOT NULL AND signup_day IS NOT NULL
),
staging_bookings AS (
    SELECT
        booking_id, customer_id, hotel_id, in_day AS check_in, out_day AS check_out,
        price, currency, status_label, nights AS stay_duration
    FROM source_bookings
    WHERE is_clean
),
error_hotels AS (
    SELECT *, 'null_city' AS error_reason FROM hotels WHERE city IS NULL
    UNION ALL SELECT *, 'invalid_star_rating' FROM hotels WHERE star_rating = 0
),
error_customers AS (
    SELECT *, 'null_email' AS error_reason FROM customers WHERE email IS NULL
    UNION ALL
    SELECT * EXCLUDE (signup_day), 'invalid_date_format'
    FROM dated_customers
    WHERE signup_date IS NOT NULL AND signup_day IS NULL
),
error_bookings AS (
    SELECT
        booking_id, customer_id, hotel_id, check_in, check_out, price, currency, booking_status,
        status_label, error_reason
    FROM source_bookings
    WHERE error_reason IS NOT NULL
),
wide_editions AS (
    SELECT
        b.edition, b.in_month,
        b.booking_id, b.in_day AS check_in, b.out_day AS check_out, b.nights AS stay_duration,
        b.price, b.currency, b.status_label,
        c.customer_id, c.name AS customer_name, c.email AS customer_email,
        c.signup_date AS customer_signup_date,
        h.hotel_id, h.name AS hotel_name, h.city AS hotel_city,
        h.country_code AS hotel_country_code, h.star_rating AS hotel_star_rating
    FROM booking_editions AS b
    JOIN staging_customers AS c USING (customer_id)
    JOIN staging_hotels AS h USING (hotel_id)
    WHERE b.is_clean
),
wide AS (
    SELECT * FROM wide_editions WHERE edition = 'source'
),
confirmed_stays AS (
    SELECT * FROM wide WHERE status_label = 'CONFIRMED' AND stay_duration BETWEEN 1 AND 365
),
layer_sizes (layer, table_name, table_rows) AS (
    SELECT 'raw', 'hotels', count(*) FROM hotels
    UNION ALL SELECT 'raw', 'customers', count(*) FROM customers
    UNION ALL SELECT 'raw', 'bookings', count(*) FROM bookings
    UNION ALL SELECT 'staging', 'hotels', count(*) FROM staging_hotels
    UNION ALL SELECT 'staging', 'customers', count(*) FROM staging_customers
    UNION ALL SELECT 'staging', 'bookings', count(*) FROM staging_bookings
    UNION ALL SELECT 'errors', 'hotels_errors', count(*) FROM error_hotels
    UNION ALL SELECT 'errors', 'customers_errors', count(*) FROM error_customers
    UNION ALL SELECT 'errors', 'bookings_errors', count(*) FROM error_bookings
    UNION ALL SELECT 'analytics', 'bookings_enriched', count(*) FROM wide
)
