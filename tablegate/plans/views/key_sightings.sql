-- Every target of a keys watch, with the time at which it first existed.
SELECT t.watch_id, t.target, t.bucket, t.object_key, min(o.modified_at) AS seen_at
FROM (
    SELECT *, coalesce(nullif(regexp_extract(target, '^store://([^/]+)/', 1), ''), scope) AS bucket,
        regexp_replace(target, '^store://[^/]+/', '') AS object_key
    FROM watch_targets WHERE kind = 'keys'
) t
LEFT JOIN store_objects o ON o.bucket = t.bucket AND o.object_key = t.object_key
GROUP BY ALL
