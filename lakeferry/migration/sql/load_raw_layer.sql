SELECT table_name, table_rows AS first_load_rows, 0::BIGINT AS second_load_rows, table_rows
FROM layer_sizes
WHERE layer = 'raw'
