SELECT bucket, object_key, size, etag, modified_at, version_count
FROM current_objects
JOIN (
    SELECT bucket, object_key, count(DISTINCT version_id) AS version_count FROM store_objects GROUP BY ALL
) USING (bucket, object_key)
