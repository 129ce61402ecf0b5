SELECT watch_id, expected IS NOT NULL AS is_numeric, count(metric) AS metric_count,
    count(metric) FILTER (
        if(expected IS NULL, coalesce(text, 'None') = pass_value, number = expected) IS NOT true
    ) AS failed_count,
    if(metric_count > 0 AND failed_count = 0, 'success', 'error') AS status
FROM watch_cells WHERE NOT by_deadline AND kind = 'value' GROUP BY watch_id, expected
