SELECT service, job_name, if(decided, if(in_time, meaning, 'error'), 'pending') AS status,
    if(decided, if(in_time, state, 'timeout'), NULL) AS reason, if(decided, ended_at, NULL) AS decided_at
FROM (
    SELECT *, started_at + INTERVAL 6 HOUR AS deadline, meaning IS NOT NULL AND polled_at <= deadline AS in_time,
        if(in_time, polled_at, deadline) AS ended_at, ended_at <= TIMESTAMPTZ '2025-03-29 00:00:00+00' AS decided
    FROM job_endings
)
