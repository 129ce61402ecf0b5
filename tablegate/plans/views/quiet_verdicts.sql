-- The first verdict of every quiet watch, or pending.
WITH compared AS (
    SELECT w.*, l.polled_at, l.listed,
        list_sort(list_distinct(coalesce(l.listed_before, w.previous_keys, []))) AS known,
        if(w.kind = 'quiet_set', l.listed <> known, len(l.listed) <> len(known)) AS changed,
        if(w.kind = 'quiet_set', NOT list_has_all(l.listed, known), len(l.listed) < len(known)) AS lost,
        changed OR l.listed_before IS NULL AS restarts
    FROM watches w JOIN listings l USING (watch_id)
), judged AS (
    SELECT watch_id, polled_at, len(listed) AS object_count,
        CASE
            WHEN changed THEN if(lost AND allow_delete IS false, 'deleted', NULL)
            WHEN polled_at - to_seconds(coalesce(period_s, 3600))
                >= max(polled_at) FILTER (restarts) OVER (PARTITION BY watch_id ORDER BY polled_at)
            THEN if(len(listed) >= coalesce(min_objects, 1), 'quiet', 'too_few')
        END AS reason
    FROM compared
)
SELECT w.watch_id, w.kind,
    CASE WHEN j.reason IS NULL THEN 'pending' WHEN j.reason = 'quiet' THEN 'success' ELSE 'error' END AS status,
    j.reason, j.polled_at AS decided_at, j.object_count
FROM watches w LEFT JOIN judged j ON j.watch_id = w.watch_id AND j.reason IS NOT NULL
WHERE w.kind IN ('quiet_count', 'quiet_set')
QUALIFY row_number() OVER (PARTITION BY w.watch_id ORDER BY j.polled_at) = 1
