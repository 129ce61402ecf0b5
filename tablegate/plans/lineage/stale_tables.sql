WITH builds AS (
    SELECT table_name, job_id, fetched_at AS built_at
    FROM table_uses JOIN job_documents USING (job_id)
    WHERE direction = 'output' AND NOT failed
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY fetched_at DESC, job_id DESC) = 1
)
SELECT b.table_name, b.job_id, b.built_at, count(DISTINCT i.table_name) AS input_count,
    count(DISTINCT i.table_name) FILTER (n.built_at > b.built_at) AS newer_count,
    if(newer_count > 0, 'pending', 'success') AS status
FROM builds b
LEFT JOIN table_uses i ON i.job_id = b.job_id AND i.table_name <> b.table_name
LEFT JOIN builds n ON n.table_name = i.table_name
GROUP BY b.table_name, b.job_id, b.built_at
