SELECT job_name, state AS final_state, culprit.task_key AS failed_task, coalesce(culprit.error, message) AS reason
FROM (
    SELECT *, list_filter(
        tasks, lambda task: state = 'FAILED' AND task.result_state = 'FAILED' AND task.error IS NOT NULL
    )[-1] AS culprit
    FROM job_polls WHERE service = 'notebook' AND state IN ('SUCCESS', 'FAILED', 'CANCELLED')
    QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY polled_at, poll_id) = 1
)
WHERE state <> 'SUCCESS'
