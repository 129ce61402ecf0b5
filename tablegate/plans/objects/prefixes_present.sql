SELECT watch_id, count(target) AS prefix_count, count(target) - count(first_at) AS missing_count,
    if(missing_count = 0, 'success', 'pending') AS status, if(missing_count = 0, max(first_at), NULL) AS ready_at
FROM (
    SELECT w.watch_id, target, min(modified_at) AS first_at
    FROM watches w
    LEFT JOIN watch_targets USING (watch_id)
    LEFT JOIN store_objects ON bucket = w.scope AND starts_with(object_key, target)
    WHERE w.kind = 'prefix' GROUP BY ALL
)
GROUP BY watch_id
