SELECT log_group, ordering,
    row_number() OVER (
        PARTITION BY log_group, ordering ORDER BY if(ordering = 'name', 0, last_ts_ms), log_stream
    )::INT AS stream_no,
    log_stream, last_ts_ms
FROM (SELECT log_group, log_stream, max(ts_ms) AS last_ts_ms FROM log_events GROUP BY ALL)
JOIN (VALUES ('name', 'p'), ('last_event', '')) requests(ordering, prefix) ON starts_with(log_stream, prefix)
QUALIFY stream_no <= 3
