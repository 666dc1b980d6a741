SELECT
    coalesce(in_month, 'unknown') AS check_in_month,
    edition = 'source' AS backfilled,
    count(*) AS wide_rows,
    count(*) FILTER (status_label = 'CONFIRMED') AS confirmed_rows,
    count(DISTINCT customer_id) AS distinct_customers
FROM wide_editions
WHERE edition = if(year(check_in) = 2023, 'source', 'mirror')
GROUP BY ALL
