SELECT * EXCLUDE (blocker), coalesce(blocker.status, 'success') AS status, blocker.watch_id AS blocking_watch_id,
    blocker.kind AS blocking_kind, blocker.reason AS blocking_reason
FROM (
    SELECT gate_id, count(*) AS watch_count, count(*) FILTER (status = 'success') AS success_count,
        count(*) FILTER (status = 'pending') AS pending_count, count(*) FILTER (status = 'error') AS error_count,
        first(v ORDER BY status <> 'error', watch_id) FILTER (status <> 'success') AS blocker
    FROM evaluate_all_watches v GROUP BY gate_id
)
