WITH found AS (
    SELECT watch_id, object_key, modified_at
    FROM watches JOIN current_objects ON bucket = scope AND object_key = subject
    WHERE coalesce(pattern, '') = ''
    UNION ALL
    SELECT watch_id, object_key, modified_at
    FROM watches
    JOIN current_files ON bucket = scope
        AND folder = if(subject = '' OR ends_with(subject, '/'), subject, subject || '/')
    JOIN wildcard_regexes USING (pattern)
    WHERE if(kind = 'pickup' AND pattern <> '', regexp_full_match(name, regex), false)
)
SELECT watch_id, object_key, modified_at,
    if(
        object_key IS NOT NULL AND (cutoff IS NULL OR date_trunc('second', modified_at) >= cutoff),
        'success', 'pending'
    ) AS status
FROM watches LEFT JOIN found USING (watch_id)
WHERE kind = 'pickup'
QUALIFY row_number() OVER (PARTITION BY watch_id ORDER BY object_key) = 1
