-- Every wildcard watch's patterns, tried against every key of its bucket.
SELECT t.watch_id, r.pattern, o.bucket, o.object_key, o.size
FROM watch_targets t
JOIN wildcard_regexes r ON r.pattern = t.target
JOIN current_objects o ON o.bucket = t.scope
WHERE t.kind = 'wildcard' AND if(
    o.bucket = t.scope AND starts_with(o.object_key, regexp_extract(t.target, '^[^*?\[]*')),
    regexp_full_match(o.object_key, r.regex),
    false
)
