-- All columns but the digests; equality is decided here by comparing the rows themselves.
WITH counted AS (
    SELECT
        * EXCLUDE (edition),
        count(*) FILTER (edition = 'source') AS in_source,
        count(*) FILTER (edition = 'mirror') AS in_target
    FROM booking_editions
    WHERE edition <> 'merged'
    GROUP BY ALL
)
SELECT
    coalesce(in_month, 'unknown') AS check_in_month,
    sum(in_source)::BIGINT AS source_rows,
    sum(in_target)::BIGINT AS target_rows,
    bool_and(in_source = in_target) AS is_equal
FROM counted
GROUP BY ALL
