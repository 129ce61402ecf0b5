SELECT service, job_name,
    count(event_id) OVER (
        PARTITION BY service, job_name ORDER BY ts_ms DESC, log_stream DESC, event_id DESC
    )::INT AS from_end,
    state AS final_state, log_stream, message
FROM job_endings
LEFT JOIN log_lines ON split_part(log_stream, '/', 1) = split_part(job_name, '/', 1)
    AND starts_with(log_stream, job_name || '/')
WHERE meaning = 'error'
QUALIFY from_end <= 10
