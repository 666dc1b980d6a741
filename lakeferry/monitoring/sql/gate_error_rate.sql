SELECT
    count_id, run_id, table_name,
    error_rows / nullif(source_rows, 0) AS error_rate,
    CASE
        WHEN error_rate IS NULL THEN 'NO_RATE' WHEN error_rate > 0.1 THEN 'TOO_MANY' ELSE 'PASSED'
    END AS verdict
FROM run_counts
