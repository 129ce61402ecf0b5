SELECT watch_id, count(object_key) AS file_count, min(object_key) AS first_key,
    if(file_count > 0, 'success', 'pending') AS status
FROM watches LEFT JOIN glob_matches USING (watch_id)
WHERE kind = 'glob' GROUP BY watch_id
