WITH attempts AS (
    SELECT DISTINCT
        *,
        CASE
            WHEN outcome = 'success' AND ended_at >= started_at
            THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6
        END AS seconds
    FROM run_steps
),
days AS (
    SELECT
        step_name,
        make_timestamp(epoch_us(started_at))::DATE AS run_date,
        count(*) AS attempts,
        count(*) FILTER (outcome = 'failed') AS failures,
        count(*) FILTER (attempt > 1) AS retries,
        count(seconds) AS timed,
        avg(seconds) AS mean_seconds,
        list(seconds ORDER BY seconds) FILTER (seconds IS NOT NULL) AS sorted
    FROM attempts
    GROUP BY ALL
)
SELECT
    * EXCLUDE (sorted),
    sorted[(timed * 50 + 99) // 100] AS p50_seconds,
    sorted[(timed * 95 + 99) // 100] AS p95_seconds,
    sorted[-1] AS max_seconds
FROM days
