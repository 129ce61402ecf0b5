SELECT watch_id, modified_at,
    CASE WHEN modified_at IS NULL THEN 'error' WHEN modified_at > cutoff THEN 'success' ELSE 'pending' END AS status
FROM watches LEFT JOIN current_objects ON bucket = scope AND object_key = subject
WHERE kind = 'updated'
