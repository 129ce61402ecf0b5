SELECT log_group, row_number() OVER (PARTITION BY log_group ORDER BY ts_ms, log_stream, event_id) AS line_no,
    event_id, log_stream, ts_ms, message
FROM log_lines
