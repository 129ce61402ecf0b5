SELECT bucket, object_key, count(DISTINCT watch_id) AS watch_count, count(DISTINCT gate_id) AS gate_count,
    min(created_at + to_seconds(timeout_s)) AS first_deadline
FROM key_sightings JOIN watches USING (watch_id)
WHERE seen_at IS NULL GROUP BY bucket, object_key
