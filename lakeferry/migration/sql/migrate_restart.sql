SELECT layer, table_name, table_rows AS rows_after_restart, table_rows AS rows_after_rerun
FROM layer_sizes
