SELECT watch_id, first_at, last_at, object_count,
    if(closes_at > TIMESTAMPTZ '2025-03-28 00:00:00+00', 'pending', status) AS status
FROM upload_bursts
