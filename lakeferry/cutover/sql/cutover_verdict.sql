WITH sides AS (
    SELECT *, coalesce(in_month, 'unknown') AS month, if(edition = 'source', 1, -1) AS sign
    FROM booking_editions
    WHERE edition IN ('source', 'mirror')
),
findings AS (
    SELECT month, edition AS finding FROM sides
    UNION ALL
    SELECT month, 'rows' FROM sides
    GROUP BY
        month, booking_id, customer_id, hotel_id, check_in, check_out, price, currency, booking_status
    HAVING sum(sign) <> 0
    UNION ALL
    SELECT month, 'money' FROM sides
    GROUP BY month, currency
    HAVING sum(sign * try_cast(price::VARCHAR AS DECIMAL(26, 2))) <> 0
    UNION ALL
    SELECT any_value(coalesce(month, 'unknown')), 'backlog'
    FROM booking_changes LEFT JOIN valid_days ON text = check_in
    WHERE changed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
        AND exported_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    GROUP BY change_id
)
SELECT
    month AS check_in_month,
    count(*) FILTER (finding = 'source') AS source_rows,
    count(*) FILTER (finding = 'mirror') AS target_rows,
    count(*) FILTER (finding = 'money') AS unbalanced_currencies,
    count(*) FILTER (finding = 'backlog') AS backlog,
    concat_ws(
        ',',
        max(finding) FILTER (finding = 'rows'),
        max(finding) FILTER (finding = 'money'),
        max(finding) FILTER (finding = 'backlog')
    ) AS failed_checks,
    if(failed_checks = '', 'PASSED', 'FAILED') AS verdict
FROM findings
GROUP BY month
