SELECT 'bronze' AS layer, 'bronze.' || feed AS table_name, 'loaded' AS status, bronze_rows AS rows_written
FROM table_sizes
