SELECT *, CASE WHEN error_count > 0 THEN 'error' WHEN pending_count > 0 THEN 'pending' ELSE 'success' END AS status
FROM (
    SELECT gate_id, count(*) AS watch_count, count(*) FILTER (status = 'pending') AS pending_count,
        count(*) FILTER (status = 'error') AS error_count
    FROM upstream_verdicts GROUP BY gate_id
)
