WITH judged AS (
    SELECT g.dataset, g.ds, m.metric,
        coalesce(c.text, m.empty)::HUGEINT AS today, coalesce(b.text, m.empty)::HUGEINT AS earlier,
        today IS NULL OR earlier IS NULL
            OR (today <> 0 AND earlier <> 0 AND greatest(today, earlier) / least(today, earlier) >= 1.5) AS failed
    FROM dataset_days g
    JOIN (VALUES ('COUNT(*)', '0'), ('COUNT(DISTINCT name)', '0'), ('SUM(value)', NULL)) m(metric, empty) ON true
    LEFT JOIN metric_texts c ON c.dataset = g.dataset AND c.metric = m.metric AND c.ds = g.ds::TEXT
    LEFT JOIN metric_texts b ON b.dataset = g.dataset AND b.metric = m.metric AND b.ds = (g.ds - 7)::TEXT
)
SELECT dataset, ds, count(*) FILTER (failed) AS failed_count, count(*) AS total_count,
    coalesce(string_agg(metric, ', ' ORDER BY metric) FILTER (failed), '') AS failed_metrics,
    if(bool_or(failed), 'error', 'success') AS status
FROM judged GROUP BY dataset, ds
