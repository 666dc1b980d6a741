WITH reports AS (
    SELECT * FROM run_counts QUALIFY count_id = max(count_id) OVER (PARTITION BY run_id, table_name)
),
compared AS (
    SELECT
        run_id, table_name, feed_id, source_rows,
        if(count(*) OVER recent = 7, quantile_disc(source_rows, 0.5) OVER recent, NULL)
            AS usual_rows
    FROM reports
    WHERE source_rows IS NOT NULL
    WINDOW recent AS (
        PARTITION BY feed_id, table_name ORDER BY run_at, run_id
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    *,
    CASE
        WHEN usual_rows IS NULL THEN 'NO_HISTORY'
        WHEN source_rows * 2 < usual_rows THEN 'LOW'
        WHEN source_rows * 2 > usual_rows * 3 THEN 'HIGH'
        ELSE 'NORMAL'
    END AS verdict
FROM compared
