WITH statements AS (
    SELECT * FROM job_polls WHERE batch_id IS NOT NULL AND batch_position IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, batch_position ORDER BY polled_at DESC, poll_id DESC) = 1
), deciding AS (
    SELECT * FROM statements WHERE state IS DISTINCT FROM 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY batch_position) = 1
)
SELECT batch_id, count(*) AS statement_count,
    count(*) FILTER (d.batch_position IS NULL OR s.batch_position < d.batch_position) AS completed_count,
    d.batch_position AS deciding_position, d.state AS deciding_state,
    if(d.state = 'FAILED', d.message, NULL) AS message,
    if(d.batch_position IS NULL, 'success', if(d.state IN ('FAILED', 'ABORTED'), 'error', 'pending')) AS status
FROM statements s LEFT JOIN deciding d USING (batch_id)
GROUP BY batch_id, d.batch_position, d.state, d.message
