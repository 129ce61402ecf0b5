SELECT watch_id, count(metric) AS metric_count,
    count(metric) FILTER (text IS NULL OR text = if(metric = 'MAX(name)', '', '0')) AS falsy_count,
    if(metric_count > 0 AND falsy_count = 0, 'success', 'error') AS status
FROM watch_cells WHERE NOT by_deadline AND kind = 'truthy' GROUP BY watch_id
