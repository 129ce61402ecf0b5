-- Every job once, with its document if that is a JSON object.
SELECT *,
    coalesce(json_type(doc, '$.status.errorResult') <> 'NULL', false) AS failed,
    try_cast(regexp_extract(doc ->> '$.statistics.query.totalBytesBilled', '^\d+$') AS BIGINT) AS billed_bytes,
    try_cast(regexp_extract(doc ->> '$.statistics.query.numDmlAffectedRows', '^\d+$') AS BIGINT) AS rows_written
FROM (
    SELECT DISTINCT job_id, fetched_at,
        if(json_valid(document) AND regexp_matches(document, '^\s*\{'), document, NULL) AS doc
    FROM query_jobs
)
