-- Walks each glob and each key of its bucket side by side, until the glob's segments are used up.
WITH RECURSIVE walk(watch_id, spans, object_key, segments, names) AS (
    SELECT w.watch_id, w.is_recursive IS true, o.object_key,
        string_split(w.subject, '/'), string_split(o.object_key, '/')
    FROM watches w JOIN current_objects o ON o.bucket = w.scope AND NOT ends_with(o.object_key, '/')
    WHERE w.kind = 'glob' AND starts_with(o.object_key || '/', regexp_extract(w.subject, '^[^*?\[]*'))
    UNION
    SELECT watch_id, spans, object_key, segments[1 + segments_used:], names[1 + names_used:]
    FROM walk
    JOIN wildcard_regexes r ON r.pattern = segments[1]
    JOIN (VALUES (1, 1), (1, 0), (0, 1)) moves(segments_used, names_used)
        ON (segments_used <> names_used) = (spans AND segments[1] = '**')
    WHERE names_used = 0 OR (
        names[1] <> '' AND (segments[1] LIKE '.%' OR names[1] NOT LIKE '.%') AND regexp_full_match(names[1], r.regex)
    )
)
SELECT DISTINCT watch_id, scope AS bucket, object_key FROM walk JOIN watches USING (watch_id) WHERE len(segments) = 0
