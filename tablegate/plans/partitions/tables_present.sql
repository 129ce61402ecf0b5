SELECT watch_id, count(column_name) AS column_count, if(column_count > 0, 'success', 'pending') AS status
FROM watches LEFT JOIN catalog_columns ON table_schema = scope AND table_name = subject
WHERE kind = 'table' GROUP BY watch_id
