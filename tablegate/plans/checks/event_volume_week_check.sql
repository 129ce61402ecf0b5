WITH daily AS (
    SELECT event_type, ts::DATE AS ds, count(*) AS n FROM events WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT t.event_type, d.ds, coalesce(c.n, 0) AS current_count, coalesce(b.n, 0) AS baseline_count,
    if(c.n > 0 AND b.n > 0, greatest(c.n, b.n) / least(c.n, b.n), NULL) AS ratio,
    if(ratio >= 1.5, 'error', 'success') AS status
FROM (SELECT DISTINCT event_type FROM daily) t
JOIN (SELECT DISTINCT ds FROM daily) d ON true
LEFT JOIN daily c ON c.event_type IS NOT DISTINCT FROM t.event_type AND c.ds = d.ds
LEFT JOIN daily b ON b.event_type IS NOT DISTINCT FROM t.event_type AND b.ds = d.ds - 7
