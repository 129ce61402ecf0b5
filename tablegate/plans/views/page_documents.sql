-- Every result page with its number, null unless it is a JSON object.
SELECT job_id, page_no, if(json_valid(text) AND regexp_matches(text, '^\s*\{'), text, NULL) AS page
FROM (
    SELECT DISTINCT job_id, generate_subscripts(result_pages, 1) AS page_no, unnest(result_pages) AS text
    FROM query_jobs
)
