SELECT service, job_name, coalesce(meaning, 'pending') AS status, if(meaning IS NULL, NULL, state) AS final_state,
    started_at, if(meaning IS NULL, NULL, polled_at) AS ended_at, poll_no AS poll_count
FROM job_endings
