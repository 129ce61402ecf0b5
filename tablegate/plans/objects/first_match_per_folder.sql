SELECT bucket, folder, min_by(object_key, name) AS object_key, count(*) AS match_count
FROM current_files WHERE ends_with(name, '.csv') GROUP BY bucket, folder
