-- All columns but run_at, which is the time of the run.
WITH counted AS (
    SELECT
        replace(table_name, '_errors', '') AS table_name,
        max(table_rows) FILTER (layer = 'raw') AS source_rows,
        max(table_rows) FILTER (layer = 'staging') AS staging_rows,
        max(table_rows) FILTER (layer = 'errors') AS error_rows
    FROM layer_sizes
    WHERE layer <> 'analytics'
    GROUP BY 1
)
SELECT
    *,
    if(source_rows = 0, 0, staging_rows / source_rows) AS row_ratio,
    if(source_rows = 0, 0, error_rows / source_rows) AS error_rate,
    if(row_ratio >= 0.9 AND error_rate <= 0.1, 'PASSED', 'FAILED') AS slo,
    (SELECT count(*) FROM wide) AS analytics_rows
FROM counted
