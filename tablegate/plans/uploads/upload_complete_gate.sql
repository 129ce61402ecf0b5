WITH flags AS (
    SELECT w.watch_id, count(object_key) = count(target) AS objects_exist,
        count(*) FILTER (modified_at > cutoff) = count(target) AS objects_updated,
        w.watch_id IN (
            SELECT watch_id FROM watches JOIN store_objects ON bucket = scope AND starts_with(object_key, subject)
        ) AS prefix_exists
    FROM watches w
    LEFT JOIN watch_targets USING (watch_id)
    LEFT JOIN current_objects ON bucket = w.scope AND object_key = target
    WHERE w.kind = 'quiet_set' GROUP BY w.watch_id
)
SELECT flags.*, q.status AS quiet_status,
    CASE
        WHEN q.status = 'error' OR NOT objects_exist THEN 'error'
        WHEN objects_updated AND prefix_exists THEN q.status
        ELSE 'pending'
    END AS status
FROM flags JOIN quiet_verdicts q USING (watch_id)
