SELECT doc ->> '$.configuration.query.destinationTable.projectId' AS project_id,
    doc ->> '$.configuration.query.destinationTable.datasetId' AS dataset_id,
    count(*) AS job_count, count(*) FILTER (failed) AS failed_count,
    coalesce(sum(billed_bytes), 0)::BIGINT AS billed_bytes, coalesce(sum(rows_written), 0)::BIGINT AS rows_written
FROM job_documents WHERE doc IS NOT NULL GROUP BY ALL
