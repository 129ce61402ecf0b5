-- The verdict of every upstream task and upstream run watch.
WITH required AS (
    SELECT *, unnest(list_distinct(logical_dates)) - to_seconds(coalesce(delta_s, 0)) AS day,
        if(len(allowed_states) > 0, allowed_states, ['success']) AS allowed
    FROM watches
), days AS (
    SELECT w.watch_id, w.day, max(r.updated_at) AS updated_at,
        bool_and(list_contains(list_concat(w.allowed, coalesce(w.failed_states, [])), r.state) IS true) AS settled,
        bool_and(list_contains(w.allowed, r.state) IS true) AS good
    FROM required w
    LEFT JOIN task_runs r ON r.dag_id = w.scope AND r.logical_date = w.day
        AND if(w.kind = 'upstream_run', r.task_id IS NULL, r.task_id = w.subject)
    GROUP BY ALL
)
SELECT watch_id, gate_id, kind, max(updated_at) AS updated_at, count(day) AS date_count,
    count(*) FILTER (settled) AS settled_count, count(*) FILTER (good) AS good_count,
    CASE WHEN settled_count < date_count THEN 'pending' WHEN good_count = date_count THEN 'success' ELSE 'error' END
        AS status
FROM watches LEFT JOIN days USING (watch_id)
WHERE kind IN ('upstream_task', 'upstream_run')
GROUP BY watch_id, gate_id, kind
