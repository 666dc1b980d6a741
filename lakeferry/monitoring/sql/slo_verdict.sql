SELECT
    count_id, run_id, table_name,
    CASE
        WHEN source_rows > 0
            AND staging_rows / nullif(source_rows, 0) >= 0.9
            AND error_rows / nullif(source_rows, 0) <= 0.1
        THEN 'PASSED' ELSE 'FAILED'
    END AS slo
FROM run_counts
