WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY changed_at, change_id) AS position
    FROM (SELECT DISTINCT * FROM booking_changes)
),
pending AS (
    SELECT
        booking_id,
        min(position) AS position,
        min(changed_at) AS pending_at,
        epoch_us(min(changed_at)) + 86400000000 AS deadline
    FROM ordered
    WHERE booking_status = 3 AND change_type <> 'delete'
    GROUP BY booking_id
)
SELECT
    pending.booking_id, pending_at, later.changed_at AS settled_at,
    CASE
        WHEN later.change_type = 'delete' THEN 'DELETED'
        WHEN later.booking_status = 1 THEN 'CONFIRMED'
        WHEN later.booking_status = 2 THEN 'CANCELLED'
        WHEN (SELECT epoch_us(max(changed_at)) FROM booking_changes) > deadline THEN 'TIMED_OUT'
        ELSE 'OPEN'
    END AS outcome
FROM pending
LEFT JOIN ordered AS later
    ON later.booking_id = pending.booking_id
    AND later.position > pending.position
    AND epoch_us(later.changed_at) <= deadline
    AND (later.change_type = 'delete' OR later.booking_status IN (1, 2))
QUALIFY row_number() OVER (PARTITION BY pending.booking_id ORDER BY later.position) = 1
