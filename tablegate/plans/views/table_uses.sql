-- Every fully named table that a job's document lists as read or written.
SELECT DISTINCT job_id, direction, t ->> 'datasetId' AS dataset_id, t ->> 'tableId' AS table_id,
    (t ->> 'projectId') || '.' || dataset_id || '.' || table_id AS table_name
FROM (
    SELECT job_id, 'input' AS direction, unnest(json_extract(doc, '$.statistics.query.referencedTables[*]')) AS t
    FROM job_documents
    UNION ALL
    SELECT job_id, 'output', json_extract(doc, '$.configuration.query.destinationTable') FROM job_documents
)
WHERE table_name IS NOT NULL
