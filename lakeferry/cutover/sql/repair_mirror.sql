WITH counted AS (
    SELECT
        * EXCLUDE (edition),
        count(*) FILTER (edition = 'source') AS in_source,
        count(*) FILTER (edition = 'mirror') AS in_mirror
    FROM booking_editions
    WHERE edition <> 'merged'
    GROUP BY ALL
)
SELECT
    coalesce(in_month, 'unknown') AS check_in_month,
    CASE
        WHEN bool_and(in_source = in_mirror) THEN 'kept'
        WHEN sum(in_mirror) = 0 THEN 'added'
        WHEN sum(in_source) = 0 THEN 'removed'
        ELSE 'replaced'
    END AS repair_action,
    sum(in_mirror)::BIGINT AS rows_before,
    sum(in_source)::BIGINT AS rows_after
FROM counted
GROUP BY check_in_month
