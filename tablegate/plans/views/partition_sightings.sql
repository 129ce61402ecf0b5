-- Every target of a named partition watch, with the time at which it was first registered.
SELECT t.watch_id, t.target, len(t.parts) > 1 AS is_valid, min(p.created_at) AS seen_at
FROM (SELECT *, string_split(target, '/') AS parts FROM watch_targets WHERE kind = 'named_partition') t
LEFT JOIN table_partitions p
    ON p.table_schema = if(contains(t.parts[1], '.'), split_part(t.parts[1], '.', 1), 'default')
    AND p.table_name = regexp_replace(t.parts[1], '^[^.]*\.', '')
    AND list_has_all(string_split(p.spec, '/'), t.parts[2:])
GROUP BY ALL
