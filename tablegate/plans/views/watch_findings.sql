-- What each kind's own job says about a watch, and why it would not succeed.
SELECT watch_id, status, 'missing' AS why, NULL::TIMESTAMPTZ AS ended_at FROM (
    SELECT watch_id, status FROM keys_present
    UNION ALL SELECT watch_id, status FROM patterns_present
    UNION ALL SELECT watch_id, status FROM prefixes_present
    UNION ALL SELECT watch_id, status FROM match_path_glob
    UNION ALL SELECT watch_id, status FROM tables_present
    UNION ALL SELECT watch_id, status FROM partitions_present
    UNION ALL SELECT watch_id, status FROM named_partitions_present
    UNION ALL
    SELECT watch_id, if(bool_or(status = 'pending'), 'pending', 'success')
    FROM watches LEFT JOIN folders_present USING (watch_id) WHERE kind = 'folder' GROUP BY watch_id
)
UNION ALL
SELECT watch_id, status, if(modified_at IS NULL, 'missing', 'stale'), NULL
FROM (SELECT * FROM objects_updated_after UNION ALL BY NAME SELECT * FROM remote_file_pickup)
UNION ALL
SELECT watch_id, if(bool_and(passes IS true), 'success', 'error'), 'check_failed', NULL FROM (
    SELECT watch_id, CASE
        WHEN kind = 'truthy' THEN text <> if(metric = 'MAX(name)', '', '0')
        WHEN expected IS NULL THEN coalesce(text, 'None') = pass_value
        WHEN kind = 'value' THEN number = expected
        ELSE number BETWEEN least(expected * (1 - tolerance), expected * (1 + tolerance))
            AND greatest(expected * (1 - tolerance), expected * (1 + tolerance))
    END AS passes
    FROM watch_cells WHERE by_deadline
    UNION ALL SELECT watch_id, status = 'success' FROM watch_intervals WHERE by_deadline
) GROUP BY watch_id
UNION ALL SELECT watch_id, status, if(status = 'error', 'upstream_failed', 'unfinished'), NULL FROM upstream_verdicts
UNION ALL SELECT watch_id, status, reason, decided_at FROM quiet_verdicts
UNION ALL
SELECT watch_id, CASE WHEN reason = 'reached' THEN 'success' WHEN reason <> 'timeout' THEN 'error' ELSE 'pending' END,
    nullif(reason, 'timeout'), decided_at
FROM job_wait_with_limits
