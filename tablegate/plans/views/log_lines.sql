-- The log lines without their copies.
SELECT DISTINCT event_id, log_group, log_stream, ts_ms, message FROM log_events
