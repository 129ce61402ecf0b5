-- Every job with its first terminal poll, or with its last poll and a null meaning if it has none.
SELECT * FROM (
    SELECT *, row_number() OVER job AS poll_no, min(polled_at) OVER job AS started_at,
        CASE
            WHEN upper(state) IN ('SUCCEEDED', 'COMPLETED', 'DONE', 'SUCCESS', 'FINISHED') THEN 'success'
            WHEN upper(state) = 'CANCELLED' AND service = 'transform' THEN 'cancelled'
            WHEN upper(state) IN (
                'FAILED', 'ERROR', 'DEAD', 'KILLED', 'ABORTED', 'CANCELLED', 'CANCEL_PENDING', 'CANCEL_STARTED'
            ) THEN 'error'
        END AS meaning
    FROM (SELECT DISTINCT service, job_name, polled_at, poll_id, state FROM job_polls)
    WINDOW job AS (PARTITION BY service, job_name ORDER BY polled_at, poll_id)
)
QUALIFY row_number() OVER (
    PARTITION BY service, job_name ORDER BY meaning IS NULL, if(meaning IS NULL, -poll_no, poll_no)
) = 1
