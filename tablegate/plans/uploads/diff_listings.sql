SELECT watch_id, polled_at, object_key, if(list_contains(listed, object_key), 'added', 'deleted') AS change
FROM (SELECT *, unnest(list_concat(listed, coalesce(listed_before, []))) AS object_key FROM listings)
WHERE list_contains(listed, object_key) <> (list_contains(listed_before, object_key) IS true)
