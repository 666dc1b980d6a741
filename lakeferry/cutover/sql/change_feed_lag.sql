WITH changes AS (
    SELECT
        change_id,
        make_timestamp(epoch_us(changed_at))::DATE AS change_date,
        make_timestamp(epoch_us(exported_at)) AS shipped,
        (epoch_us(exported_at) - epoch_us(changed_at)) / 1e6 AS seconds,
        count(*) AS deliveries
    FROM booking_changes
    GROUP BY ALL
)
SELECT
    change_date,
    count(*) AS change_count,
    sum(deliveries - 1)::BIGINT AS repeated_rows,
    list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_lag_seconds,
    max(seconds) AS max_lag_seconds,
    count(*) FILTER (seconds > 86400) AS late_changes,
    (
        SELECT count(*)
        FROM changes AS earlier
        WHERE earlier.change_date <= own.change_date AND earlier.shipped >= own.change_date + 1
    ) AS backlog
FROM changes AS own
GROUP BY change_date
