SELECT watch_id, low, high,
    count(metric) FILTER (
        if(expected IS NULL, coalesce(text, 'None') = pass_value, number BETWEEN low AND high) IS NOT true
    ) AS failed_count,
    if(count(metric) > 0 AND failed_count = 0, 'success', 'error') AS status
FROM (
    SELECT *, least(expected * (1 - tolerance), expected * (1 + tolerance)) AS low,
        greatest(expected * (1 - tolerance), expected * (1 + tolerance)) AS high
    FROM watch_cells WHERE NOT by_deadline AND kind = 'tolerance'
)
GROUP BY watch_id, low, high
