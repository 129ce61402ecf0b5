-- Severity 1 is success, 2 is pending and 3 is error.
WITH verdicts AS (
    SELECT gate_id, watch_id, CASE kind
        WHEN 'table' THEN if(
            EXISTS (SELECT 1 FROM catalog_columns WHERE table_schema = scope AND table_name = subject), 1, 2
        )
        WHEN 'keys' THEN if(watch_id IN (SELECT watch_id FROM key_sightings WHERE seen_at IS NULL), 2, 1)
        ELSE CASE WHEN modified_at IS NULL THEN 3 WHEN modified_at > cutoff THEN 1 ELSE 2 END
    END AS severity
    FROM watches LEFT JOIN current_objects ON bucket = scope AND object_key = subject
    WHERE kind IN ('table', 'keys', 'updated')
)
SELECT gate_id, count(*) AS watch_count, count(*) FILTER (severity = 1) AS success_count,
    ['success', 'pending', 'error'][max(severity)] AS status,
    first(watch_id ORDER BY severity DESC, watch_id) FILTER (severity > 1) AS blocking_watch_id
FROM verdicts GROUP BY gate_id
