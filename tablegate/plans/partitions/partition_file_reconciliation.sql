WITH registered AS (
    SELECT *, regexp_extract(location, '^store://([^/]+)/', 1) AS bucket,
        regexp_replace(if(ends_with(location, '/'), location, location || '/'), '^store://[^/]+/', '') AS folder
    FROM table_partitions
    QUALIFY row_number() OVER (
        PARTITION BY table_schema, table_name, spec ORDER BY created_at DESC, partition_id DESC
    ) = 1
)
SELECT table_schema, table_name, spec,
    count(*) FILTER (name[1] NOT IN ('_', '.')) AS file_count,
    coalesce(sum(size) FILTER (name[1] NOT IN ('_', '.')), 0)::BIGINT AS total_bytes,
    count(*) FILTER (name = '_SUCCESS') > 0 AS has_marker,
    if(p.bucket <> '', if(has_marker AND file_count > 0, 'success', 'pending'), 'error') AS status
FROM registered p LEFT JOIN current_files f ON f.bucket = nullif(p.bucket, '') AND f.folder = p.folder
GROUP BY table_schema, table_name, spec, p.bucket
