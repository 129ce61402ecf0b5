SELECT watch_id, target_position::INT AS target_position, object_key, size, modified_at
FROM (
    SELECT watch_id, scope, generate_subscripts(targets, 1) AS target_position, unnest(targets) AS target
    FROM watches WHERE kind = 'prefix'
)
JOIN current_objects ON bucket = scope AND starts_with(object_key, target)
WHERE size IS NOT NULL AND NOT contains(substr(object_key, length(target) + 1), '/')
