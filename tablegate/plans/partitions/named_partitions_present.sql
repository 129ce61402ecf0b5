SELECT watch_id, count(target) AS name_count, count(*) FILTER (NOT is_valid) AS invalid_count,
    count(*) FILTER (is_valid AND seen_at IS NULL) AS missing_count,
    CASE WHEN name_count = 0 OR invalid_count > 0 THEN 'error' WHEN missing_count > 0 THEN 'pending' ELSE 'success' END
        AS status
FROM watches LEFT JOIN partition_sightings USING (watch_id)
WHERE kind = 'named_partition' GROUP BY watch_id
