SELECT
    file_id,
    first(file_id) OVER same_bytes AS original_file_id,
    file_path = first(file_path) OVER same_bytes AS same_path,
    octet_length(content) AS size_bytes
FROM booking_files
WHERE octet_length(content) > 0
WINDOW same_bytes AS (PARTITION BY content ORDER BY landed_at, file_id)
QUALIFY file_id <> original_file_id
