WITH falsy AS (
    SELECT job_id, count(*) AS n FROM result_cells
    WHERE page_no = 1 AND row_no = 1
        AND NOT coalesce(long_value <> 0, double_value <> 0, bool_value, text_value <> '', false)
    GROUP BY job_id
)
SELECT job_id, if(json_array_length(page, '$.rows') > 0, coalesce(n, 0), NULL) AS falsy_count,
    if(falsy_count = 0, 'success', 'error') AS status,
    CASE WHEN page IS NULL THEN 'unreadable' WHEN falsy_count IS NULL THEN 'no_rows' WHEN n > 0 THEN 'falsy' END
        AS reason
FROM page_documents LEFT JOIN falsy USING (job_id)
WHERE page_no = 1
