SELECT dataset, count(value) AS loaded_rows, count(*) - count(value) AS rejected_rows,
    count(value) FILTER (ds = '2025-03-20') AS day_rows, count(value) FILTER (ds = '2025-03-19') AS prior_rows,
    greatest(day_rows, prior_rows) / nullif(least(day_rows, prior_rows), 0) AS ratio,
    if(loaded_rows > 0, 'success', 'error') AS count_status,
    if(day_rows = count(*) FILTER (ds = '2025-03-20'), 'success', 'error') AS value_status,
    if(ratio >= 1.5, 'error', 'success') AS interval_status
FROM measurements GROUP BY dataset
