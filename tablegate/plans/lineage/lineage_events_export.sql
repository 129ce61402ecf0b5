SELECT job_id, if(doc IS NULL, 'unreadable', if(failed, 'error', 'success')) AS status,
    if(doc IS NULL, NULL, coalesce(tables_read, '')) AS inputs, output, billed_bytes, rows_written,
    doc ->> '$.status.errorResult.message' AS error_message
FROM job_documents
LEFT JOIN (
    SELECT job_id,
        string_agg(DISTINCT table_name, ',' ORDER BY table_name) FILTER (direction = 'input') AS tables_read,
        min(table_name) FILTER (direction = 'output') AS output
    FROM table_uses GROUP BY job_id
) USING (job_id)
