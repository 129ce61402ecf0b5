SELECT w.watch_id, coalesce(len(list_distinct(w.targets)), 0) AS pattern_count,
    pattern_count - count(DISTINCT m.pattern) AS missing_count,
    if(missing_count = 0, 'success', 'pending') AS status
FROM watches w LEFT JOIN wildcard_matches m USING (watch_id)
WHERE w.kind = 'wildcard' GROUP BY w.watch_id, w.targets
