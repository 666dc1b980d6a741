WITH reports AS (
    SELECT * FROM run_counts QUALIFY count_id = max(count_id) OVER (PARTITION BY run_id, table_name)
)
SELECT
    run_id,
    unnest(['Source', 'Staging', 'Errors']) AS series,
    table_name AS label,
    unnest([source_rows, staging_rows, error_rows])::DOUBLE AS amount,
    CASE
        WHEN source_rows > 0
            AND staging_rows / nullif(source_rows, 0) >= 0.9
            AND error_rows / nullif(source_rows, 0) <= 0.1
        THEN 'PASSED' ELSE 'FAILED'
    END AS slo
FROM reports
UNION ALL
SELECT
    run_id, 'Duration', step_name,
    sum(epoch_us(ended_at) - epoch_us(started_at)) FILTER (ended_at >= started_at) / 1e6,
    NULL
FROM (SELECT DISTINCT * FROM run_steps)
GROUP BY run_id, step_name
