-- The distance is worked out on code points, because the built-in function counts bytes.
WITH RECURSIVE listings AS (
    SELECT DISTINCT hotel_id, lower(trim(city, ' ')) AS city, lower(trim(name, ' ')) AS name
    FROM hotels
    WHERE trim(city, ' ') <> '' AND trim(name, ' ') <> ''
),
alignments AS (
    SELECT
        a.hotel_id, b.hotel_id AS other_hotel_id, a.name AS rest, b.name AS other_rest, 0 AS edits
    FROM listings AS a JOIN listings AS b ON a.city = b.city AND a.hotel_id < b.hotel_id
    WHERE abs(length(a.name) - length(b.name)) <= 2
    UNION
    SELECT
        hotel_id, other_hotel_id, substr(rest, 1 + taken), substr(other_rest, 1 + other_taken),
        edits + (taken <> other_taken OR rest[1] <> other_rest[1])::INTEGER AS next_edits
    FROM alignments
    JOIN (VALUES (1, 1), (1, 0), (0, 1)) AS steps (taken, other_taken)
        ON taken <= length(rest) AND other_taken <= length(other_rest)
    WHERE next_edits <= 2
)
SELECT hotel_id, other_hotel_id, min(edits) AS edits
FROM alignments
WHERE rest = '' AND other_rest = ''
GROUP BY ALL
