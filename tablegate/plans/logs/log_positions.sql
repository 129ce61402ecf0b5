SELECT log_group, log_stream, ts_ms AS last_ts_ms, count(*) AS skip_count
FROM log_lines GROUP BY log_group, log_stream, ts_ms
QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY log_group, log_stream)
