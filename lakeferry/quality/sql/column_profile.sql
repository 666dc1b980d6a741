-- A row of nulls is added to each table, so that the columns of an empty one are listed too.
WITH cells (table_name, column_name, value) AS (
    SELECT 'hotels', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hotels UNION ALL BY NAME SELECT NULL AS name)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers UNION ALL BY NAME SELECT NULL AS name)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bookings', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bookings UNION ALL BY NAME SELECT NULL AS price)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT
        *,
        column_name IN ('name', 'city', 'email', 'signup_date', 'check_in', 'check_out', 'currency')
            AS is_text,
        count(value) AS copies
    FROM cells
    GROUP BY ALL
)
SELECT
    table_name, column_name,
    count(value) AS distinct_values,
    max(copies) AS top_rows,
    min(try_cast(value AS DOUBLE)) FILTER (NOT is_text AND value <> 'nan') AS min_number,
    max(try_cast(value AS DOUBLE)) FILTER (NOT is_text AND value <> 'nan') AS max_number,
    (min(length(value)) FILTER (is_text))::INTEGER AS min_length,
    (max(length(value)) FILTER (is_text))::INTEGER AS max_length,
    (sum(if(trim(value, ' ') = '', copies, 0)) FILTER (is_text))::BIGINT AS blank_rows
FROM counted
GROUP BY ALL
