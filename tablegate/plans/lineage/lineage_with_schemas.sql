SELECT job_id, direction, u.table_name, count(column_name) AS column_count,
    string_agg(column_name || ':' || coalesce(data_type, 'UNKNOWN'), ',' ORDER BY ordinal_position, column_name)
        AS column_list
FROM table_uses u
LEFT JOIN catalog_columns c ON c.table_schema = upper(dataset_id) AND c.table_name = upper(table_id)
GROUP BY ALL
