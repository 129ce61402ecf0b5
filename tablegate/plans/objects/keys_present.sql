SELECT watch_id, count(target) AS required_count, count(target) FILTER (seen_at IS NULL) AS missing_count,
    min(target) FILTER (seen_at IS NULL) AS first_missing, if(missing_count = 0, 'success', 'pending') AS status
FROM watches LEFT JOIN key_sightings USING (watch_id)
WHERE kind = 'keys' GROUP BY watch_id
