SELECT q.watch_id, count(object_key) = count(target) AS keys_ready,
    count(*) FILTER (size > 1024) = count(target) AS sizes_ready,
    q.status AS quiet_status, if(sizes_ready, q.status, 'pending') AS status
FROM quiet_verdicts q
LEFT JOIN watch_targets USING (watch_id)
LEFT JOIN current_objects ON bucket = scope AND object_key = target
WHERE q.kind = 'quiet_count' GROUP BY q.watch_id, q.status
