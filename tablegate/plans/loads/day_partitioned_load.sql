SELECT ds, strftime(ds, '%Y%m%d') AS partition_name, coalesce(n, 0) AS row_count, total::BIGINT AS value_sum,
    if(n > 0, 'success', 'pending') AS status
FROM (SELECT ds, count(*) AS n, sum(value) AS total FROM dated_measurements WHERE value IS NOT NULL GROUP BY ds)
FULL JOIN (SELECT DATE '2025-03-01' + range::INT AS ds FROM range(31)) USING (ds)
