-- A first evaluation, at a time by which all watches exist and all facts have been reported.
WITH checked AS (
    SELECT *, TIMESTAMPTZ '2025-03-31 00:00:00+00' AS as_of, created_at + to_seconds(timeout_s) AS deadline,
        kind IN ('truthy', 'value', 'tolerance', 'interval_ratio', 'interval_diff') AS is_check,
        CASE
            WHEN status IS NULL AND NOT is_check THEN 'unknown kind'
            WHEN timeout_s < 0 THEN 'timeout_s is not zero or more'
            WHEN scope IS NULL AND kind NOT IN ('keys', 'partition', 'named_partition') THEN 'scope is not set'
            WHEN subject IS NULL AND kind IN (
                'glob', 'updated', 'pickup', 'quiet_count', 'quiet_set', 'table', 'partition', 'upstream_task', 'job'
            ) THEN 'subject is not set'
            WHEN cutoff IS NULL AND kind = 'updated' THEN 'cutoff is not set'
            WHEN check_day IS NULL AND is_check THEN 'check_day is not set'
            WHEN pass_value IS NULL AND kind IN ('value', 'tolerance') THEN 'pass_value is not set'
            WHEN threshold IS NULL AND kind LIKE 'interval%' THEN 'threshold is not set'
            WHEN period_s < 0 AND kind LIKE 'quiet%' THEN 'period_s is negative'
            WHEN status = 'error' AND kind = 'partition' THEN 'malformed clause'
            WHEN status = 'error' AND kind = 'named_partition' THEN 'missing or malformed partition name'
            WHEN status IS NULL OR watch_id IN (SELECT watch_id FROM watch_cells WHERE metric IS NULL)
                THEN 'no known metric'
        END AS flaw,
        CASE
            WHEN status = 'pending' OR is_check OR (kind = 'updated' AND status = 'error') THEN NULL
            ELSE coalesce(ended_at, greatest(ready_at, created_at))
        END AS wait_ended_at
    FROM watches LEFT JOIN watch_findings USING (watch_id) LEFT JOIN watch_ready_times USING (watch_id)
)
SELECT watch_id, gate_id, kind,
    CASE WHEN flaw IS NOT NULL OR timed_out THEN 'error' WHEN may_yet_pass THEN 'pending' ELSE c.status END AS status,
    CASE
        WHEN flaw IS NOT NULL THEN 'invalid: ' || flaw
        WHEN timed_out THEN 'timeout'
        WHEN c.status <> 'success' OR ended_at IS NOT NULL THEN why
    END AS reason,
    CASE
        WHEN flaw IS NOT NULL THEN as_of
        WHEN timed_out THEN deadline
        WHEN c.status <> 'pending' AND NOT may_yet_pass THEN coalesce(wait_ended_at, least(as_of, deadline))
    END AS decided_at,
    as_of AS evaluated_at, 1 AS attempts
FROM (
    SELECT *, if(status = 'pending', deadline <= as_of, wait_ended_at > deadline) AS timed_out,
        is_check AND status = 'error' AND as_of < deadline AS may_yet_pass
    FROM checked
) c
