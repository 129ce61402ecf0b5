-- Every target of a keys, prefix or wildcard watch, which may be a URL, with each key that satisfies it or with null.
WITH located AS (
    SELECT *, coalesce(nullif(regexp_extract(target, '^store://([^/]+)/', 1), ''), scope) AS bucket,
        regexp_replace(target, '^store://[^/]+/', '') AS wanted
    FROM watch_targets WHERE kind IN ('keys', 'prefix', 'wildcard')
)
SELECT watch_id, target, bucket, object_key FROM located LEFT JOIN (
    SELECT watch_id, target, object_key
    FROM located t LEFT JOIN wildcard_regexes r ON r.pattern = wanted JOIN current_objects o ON o.bucket = t.bucket
    WHERE CASE
        WHEN kind = 'keys' THEN object_key = wanted
        WHEN kind = 'prefix' THEN starts_with(object_key, wanted)
        WHEN o.bucket = t.bucket AND starts_with(object_key, regexp_extract(wanted, '^[^*?\[]*'))
            THEN regexp_full_match(object_key, r.regex)
    END
) USING (watch_id, target)
