-- All columns but message, whose rounding and wording the tests check on their own.
WITH gates AS (
    SELECT *, 'QG3-ratio' AS gate, staging_rows AS part, 0.9::DOUBLE AS threshold FROM run_counts
    UNION ALL SELECT *, 'QG3-error', error_rows, 0.1::DOUBLE FROM run_counts
)
SELECT
    count_id, gate, run_id, table_name,
    part / nullif(source_rows, 0) AS measured,
    threshold,
    CASE
        WHEN gate = 'QG3-ratio' AND measured >= threshold THEN 'PASSED'
        WHEN gate = 'QG3-error' AND measured <= threshold THEN 'PASSED'
        ELSE 'FAILED'
    END AS status
FROM gates
