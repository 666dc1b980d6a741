WITH cells (table_name, column_name, text) AS (
    SELECT 'customers', 'signup_date', signup_date FROM customers
    UNION ALL SELECT 'bookings', 'check_in', check_in FROM bookings
    UNION ALL SELECT 'bookings', 'check_out', check_out FROM bookings
)
SELECT
    table_name, column_name,
    regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS row_count,
    count(day) AS valid_rows,
    min(text) AS example
FROM cells LEFT JOIN valid_days USING (text)
GROUP BY ALL
