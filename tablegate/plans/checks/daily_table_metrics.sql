SELECT g.dataset, g.ds, m.metric, coalesce(t.text, m.empty)::BIGINT AS metric_value
FROM dataset_days g
JOIN (
    VALUES ('COUNT(*)', '0'), ('COUNT(DISTINCT name)', '0'), ('SUM(value)', NULL), ('MIN(value)', NULL)
) m(metric, empty) ON true
LEFT JOIN metric_texts t ON t.dataset = g.dataset AND t.metric = m.metric AND t.ds = g.ds::TEXT
