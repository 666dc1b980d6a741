WITH counted (table_name, column_name, row_count, filled) AS (
    SELECT
        'hotels', unnest(['hotel_id', 'name', 'city', 'country_code', 'star_rating']), count(*),
        unnest([count(hotel_id), count(name), count(city), count(country_code), count(star_rating)])
    FROM hotels
    UNION ALL
    SELECT
        'customers', unnest(['customer_id', 'name', 'email', 'signup_date']), count(*),
        unnest([count(customer_id), count(name), count(email), count(signup_date)])
    FROM customers
    UNION ALL
    SELECT
        'bookings',
        unnest([
            'booking_id', 'customer_id', 'hotel_id', 'check_in',
            'check_out', 'price', 'currency', 'booking_status'
        ]),
        count(*),
        unnest([
            count(booking_id), count(customer_id), count(hotel_id), count(check_in),
            count(check_out), count(price), count(currency), count(booking_status)
        ])
    FROM bookings
)
SELECT
    table_name, column_name, row_count,
    row_count - filled AS null_rows,
    null_rows / nullif(row_count, 0) AS null_rate
FROM counted
