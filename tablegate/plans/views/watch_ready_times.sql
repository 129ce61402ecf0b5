-- When the last of the things that each watch awaits first appeared.
SELECT watch_id, max(first_at) AS ready_at FROM (
    SELECT watch_id, seen_at AS first_at FROM key_sightings
    UNION ALL SELECT watch_id, seen_at FROM partition_sightings
    UNION ALL SELECT watch_id, min(registered_at) FROM clause_matches GROUP BY watch_id
    UNION ALL SELECT watch_id, ready_at FROM prefixes_present
    UNION ALL SELECT watch_id, updated_at FROM upstream_verdicts
    UNION ALL
    SELECT watch_id, min(modified_at)
    FROM (SELECT * FROM wildcard_matches UNION ALL BY NAME SELECT * FROM glob_matches)
    JOIN store_objects USING (bucket, object_key) GROUP BY watch_id, pattern
    UNION ALL
    SELECT watch_id, min(modified_at)
    FROM watch_targets JOIN store_objects
        ON bucket = scope AND starts_with(object_key, if(ends_with(target, '/'), target, target || '/'))
    WHERE kind = 'folder' GROUP BY watch_id, target
    UNION ALL
    SELECT watch_id, min(o.modified_at)
    FROM watches LEFT JOIN remote_file_pickup p USING (watch_id)
    JOIN store_objects o ON bucket = scope AND o.object_key = if(kind = 'updated', subject, p.object_key)
    WHERE if(kind = 'updated', o.modified_at > cutoff, cutoff IS NULL OR date_trunc('second', o.modified_at) >= cutoff)
    GROUP BY watch_id
) GROUP BY watch_id
