WITH reports AS (
    SELECT
        *,
        coalesce(
            source_rows > 0
            AND staging_rows / nullif(source_rows, 0) >= 0.9
            AND error_rows / nullif(source_rows, 0) <= 0.1,
            false
        )::INTEGER AS passed
    FROM run_counts
    QUALIFY count_id = max(count_id) OVER (PARTITION BY run_id, table_name)
),
spells AS (
    SELECT *, sum(passed) OVER feed AS spell, avg(passed) OVER feed AS pass_rate
    FROM reports
    WINDOW feed AS (PARTITION BY feed_id, table_name ORDER BY run_at, run_id)
)
SELECT
    run_id, table_name, feed_id, run_at,
    if(passed = 1, 'PASSED', 'FAILED') AS slo,
    (sum(1 - passed) OVER spell)::BIGINT AS failed_streak,
    pass_rate
FROM spells
WINDOW spell AS (PARTITION BY feed_id, table_name, spell ORDER BY run_at, run_id)
