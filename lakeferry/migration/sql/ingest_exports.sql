WITH exports (position, table_name, min_rows) AS (
    VALUES (1, 'hotels', 40), (2, 'customers', 150), (3, 'bookings', 400)
),
gated AS (
    SELECT
        *,
        coalesce(position > min(position) FILTER (table_rows < min_rows) OVER (), false) AS skipped
    FROM exports JOIN layer_sizes USING (table_name)
    WHERE layer = 'raw'
)
SELECT
    table_name,
    min_rows::BIGINT AS min_rows,
    CASE WHEN NOT skipped THEN table_rows END AS source_rows,
    CASE
        WHEN skipped THEN 'NOT_RUN'
        WHEN table_rows = 0 THEN 'EMPTY'
        WHEN table_rows < min_rows THEN 'TOO_FEW'
        ELSE 'COPIED'
    END AS status,
    CASE WHEN skipped OR table_rows < min_rows THEN 0 ELSE table_rows END AS copied_rows
FROM gated
