WITH waits AS (
    SELECT *, created_at + to_seconds(timeout_s) AS deadline,
        deadline <= TIMESTAMPTZ '2025-03-29 00:00:00+00' AS is_over
    FROM watches WHERE kind = 'job'
), tries AS (
    SELECT watch_id, polled_at, row_number() OVER (PARTITION BY watch_id ORDER BY polled_at, poll_id) AS try_no,
        CASE
            WHEN list_contains(allowed_states, state) THEN 'reached'
            WHEN list_contains(failed_states, state) THEN 'failed'
            WHEN try_no = max_tries THEN 'max_tries'
        END AS decision
    FROM waits JOIN (SELECT DISTINCT * FROM job_polls) ON service = scope AND job_name = subject
    WHERE polled_at BETWEEN created_at AND deadline
)
SELECT w.watch_id,
    CASE WHEN decision = 'reached' THEN 'success' WHEN decision IS NOT NULL OR is_over THEN 'error' ELSE 'pending' END
        AS status,
    coalesce(decision, if(is_over, 'timeout', NULL)) AS reason,
    coalesce(polled_at, if(is_over, deadline, NULL)) AS decided_at
FROM waits w LEFT JOIN tries t ON t.watch_id = w.watch_id AND decision IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY w.watch_id ORDER BY try_no) = 1
