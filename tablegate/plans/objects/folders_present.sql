SELECT watch_id, folder, if(count(object_key) > 0, 'success', 'pending') AS status
FROM (SELECT *, if(ends_with(target, '/'), target, target || '/') AS folder FROM watch_targets)
LEFT JOIN store_objects ON bucket = scope AND starts_with(object_key, folder)
WHERE kind = 'folder' GROUP BY watch_id, folder
