SELECT watch_id, target AS prefix, target || split_part(rest, '/', 1) || '/' AS folder, count(*) AS key_count
FROM (
    SELECT *, substr(object_key, length(target) + 1) AS rest
    FROM watch_targets JOIN current_objects ON bucket = scope AND starts_with(object_key, target)
    WHERE kind = 'prefix'
)
WHERE contains(rest, '/') GROUP BY ALL
