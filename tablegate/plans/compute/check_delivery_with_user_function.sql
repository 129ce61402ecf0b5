SELECT watch_id, count(size) AS file_count,
    if(bool_or(is_missing), NULL, coalesce(min(size) >= median(size) / 2, false)) AS accepted,
    if(accepted, 'success', 'pending') AS status
FROM watches
LEFT JOIN (
    SELECT DISTINCT watch_id, bucket, object_key, object_key IS NULL AS is_missing FROM target_keys
) USING (watch_id)
LEFT JOIN current_objects USING (bucket, object_key)
WHERE kind IN ('keys', 'wildcard') GROUP BY watch_id
