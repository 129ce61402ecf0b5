WITH jobs AS (
    SELECT job_name,
        CASE
            WHEN state = 'Failed' THEN 'error'
            WHEN state NOT IN ('InProgress', 'Stopping', 'Stopped') THEN 'success'
            ELSE 'pending'
        END AS status,
        if(status = 'error', message, NULL) AS failure_reason
    FROM job_polls WHERE service = 'training'
    QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY status = 'pending', polled_at, poll_id) = 1
)
SELECT jobs.*, count(DISTINCT log_stream) AS stream_count, count(event_id) AS line_count,
    last(message ORDER BY ts_ms, log_stream, event_id) AS last_message
FROM jobs
LEFT JOIN log_lines ON split_part(log_stream, '/', 1) = split_part(job_name, '/', 1)
    AND starts_with(log_stream, job_name || '/')
GROUP BY ALL
