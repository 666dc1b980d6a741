SELECT
    booking_id, customer_id, hotel_id, check_in, check_out, price, currency, booking_status,
    change_id, changed_at, false AS is_deleted
FROM last_changes
WHERE change_type <> 'delete'
UNION ALL BY NAME
SELECT booking_id, change_id, changed_at, true AS is_deleted
FROM last_changes
WHERE change_type = 'delete'
