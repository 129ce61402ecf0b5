SELECT g.dataset, g.ds, m.metric,
    coalesce(c.text, m.empty)::BIGINT AS current_value, coalesce(b.text, m.empty)::BIGINT AS baseline_value,
    abs(nullif(current_value, 0) - baseline_value) / nullif(baseline_value, 0) AS ratio,
    if(current_value IS NULL OR baseline_value IS NULL OR ratio >= m.bound, 'error', 'success') AS status
FROM dataset_days g
JOIN (VALUES ('COUNT(*)', '0', 0.5), ('SUM(value)', NULL, 1.0)) m(metric, empty, bound) ON true
LEFT JOIN metric_texts c ON c.dataset = g.dataset AND c.metric = m.metric AND c.ds = g.ds::TEXT
LEFT JOIN metric_texts b ON b.dataset = g.dataset AND b.metric = m.metric AND b.ds = (g.ds - 1)::TEXT
