WITH daily AS (
    UNPIVOT (
        SELECT bucket, make_timestamp(epoch_us(modified_at))::DATE AS ds,
            count(*) AS files, sum(size)::BIGINT AS bytes
        FROM (SELECT DISTINCT * FROM store_objects) GROUP BY ALL
    ) ON files, bytes INTO NAME metric VALUE n
)
SELECT g.bucket, d.ds, m.metric, coalesce(c.n, 0) AS current_value, coalesce(b.n, 0) AS baseline_value,
    if(c.n <> 0 AND b.n <> 0, greatest(c.n, b.n) / least(c.n, b.n), NULL) AS ratio,
    if(ratio < 1.5 OR (current_value = 0 AND baseline_value = 0), 'success', 'error') AS status
FROM (SELECT DISTINCT bucket FROM daily) g
JOIN (SELECT DISTINCT ds FROM daily) d ON true
JOIN (VALUES ('files'), ('bytes')) m(metric) ON true
LEFT JOIN daily c ON c.bucket = g.bucket AND c.metric = m.metric AND c.ds = d.ds
LEFT JOIN daily b ON b.bucket = g.bucket AND b.metric = m.metric AND b.ds = d.ds - 7
