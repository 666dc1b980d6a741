WITH calendar AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM hotel_snapshots)
),
kept AS (
    SELECT *, [name, city, country_code::VARCHAR, star_rating::VARCHAR] AS attributes
    FROM hotel_snapshots JOIN calendar USING (snapshot_date)
    WHERE hotel_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY hotel_id, snapshot_date
        ORDER BY star_rating DESC, name DESC, city DESC, country_code DESC
    )
),
marked AS (
    SELECT
        *,
        lag(next_date) OVER hotel IS DISTINCT FROM snapshot_date
            OR lag(attributes) OVER hotel IS DISTINCT FROM attributes AS begins
    FROM kept
    WINDOW hotel AS (PARTITION BY hotel_id ORDER BY snapshot_date)
),
numbered AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY hotel_id ORDER BY snapshot_date) AS version
    FROM marked
)
SELECT
    hotel_id,
    min(snapshot_date) AS valid_from,
    last(next_date ORDER BY snapshot_date) AS valid_to,
    valid_to IS NULL AS is_current,
    name, city, country_code, star_rating
FROM numbered
GROUP BY hotel_id, version, name, city, country_code, star_rating
