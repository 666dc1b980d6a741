WITH RECURSIVE parents AS (
    SELECT booking_id, last(replaces_id ORDER BY changed_at, change_id) AS parent_id
    FROM booking_changes
    WHERE replaces_id IS NOT NULL
    GROUP BY booking_id
),
rooted AS (
    SELECT booking_id, parent_id AS root_id, 1 AS hops
    FROM parents
    WHERE parent_id NOT IN (SELECT booking_id FROM parents)
    UNION ALL
    SELECT parents.booking_id, root_id, hops + 1
    FROM rooted JOIN parents ON parents.parent_id = rooted.booking_id
)
SELECT booking_id, parent_id, root_id, hops, root_id IS NULL AS has_loop
FROM parents LEFT JOIN rooted USING (booking_id)
