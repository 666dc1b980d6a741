SELECT
    count_id, run_id, table_name,
    staging_rows / nullif(source_rows, 0) AS row_ratio,
    staging_rows - source_rows AS row_gap,
    CASE
        WHEN row_ratio IS NULL THEN 'NO_RATIO'
        WHEN row_ratio < 0.95 THEN 'TOO_FEW'
        WHEN row_ratio > 1 THEN 'TOO_MANY'
        ELSE 'PASSED'
    END AS verdict
FROM run_counts
