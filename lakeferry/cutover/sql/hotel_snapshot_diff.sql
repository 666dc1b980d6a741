WITH calendar AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM hotel_snapshots)
),
kept AS (
    SELECT *
    FROM hotel_snapshots JOIN calendar USING (snapshot_date)
    WHERE hotel_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY hotel_id, snapshot_date
        ORDER BY star_rating DESC, name DESC, city DESC, country_code DESC
    )
),
compared AS (
    SELECT
        coalesce(later.hotel_id, earlier.hotel_id) AS hotel_id,
        coalesce(later.snapshot_date, earlier.next_date) AS snapshot_date,
        CASE
            WHEN earlier.hotel_id IS NULL THEN 'insert'
            WHEN later.hotel_id IS NULL THEN 'delete'
            ELSE 'update'
        END AS change_type,
        CASE WHEN earlier.hotel_id = later.hotel_id THEN concat_ws(
            ',',
            CASE WHEN earlier.name IS DISTINCT FROM later.name THEN 'name' END,
            CASE WHEN earlier.city IS DISTINCT FROM later.city THEN 'city' END,
            CASE WHEN earlier.country_code IS DISTINCT FROM later.country_code
                THEN 'country_code' END,
            CASE WHEN earlier.star_rating IS DISTINCT FROM later.star_rating THEN 'star_rating' END
        ) END AS changed_columns
    FROM kept AS earlier
    FULL JOIN kept AS later
        ON later.hotel_id = earlier.hotel_id AND later.snapshot_date = earlier.next_date
)
SELECT *
FROM compared
WHERE snapshot_date > (SELECT min(snapshot_date) FROM calendar)
    AND changed_columns IS DISTINCT FROM ''
