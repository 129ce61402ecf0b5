SELECT w.watch_id, count(DISTINCT m.object_key) FILTER (m.size IS NOT NULL) AS object_count,
    coalesce(max(m.size) > 1024, false) AS any_large, coalesce(min(m.size) > 1024, true) AS all_large,
    if(all_large AND count(DISTINCT m.pattern) = coalesce(len(list_distinct(w.targets)), 0), 'success', 'pending')
        AS status
FROM watches w LEFT JOIN wildcard_matches m USING (watch_id)
WHERE w.kind = 'wildcard' GROUP BY w.watch_id, w.targets
