SELECT t.watch_id, t.target AS prefix, o.object_key, if(o.object_key IS NULL, 'pending', 'success') AS status
FROM watch_targets t LEFT JOIN current_objects o ON o.bucket = t.scope AND starts_with(o.object_key, t.target)
WHERE t.kind = 'prefix'
