-- Every interval watch's metrics on its day and its baseline day, judged by its kind's formula.
SELECT watch_id, by_deadline, kind, metric, current_value, baseline_value,
    CASE
        WHEN current_value = 0 OR baseline_value = 0 OR current_value IS NULL OR baseline_value IS NULL THEN NULL
        WHEN kind = 'interval_diff' THEN abs(current_value::HUGEINT - baseline_value) / baseline_value
        ELSE greatest(current_value, baseline_value) / least(current_value, baseline_value)
    END AS ratio,
    CASE
        WHEN current_value IS NULL OR baseline_value IS NULL OR threshold IS NULL THEN 'error'
        WHEN ratio IS NULL THEN if(ignore_zero IS false, 'error', 'success')
        ELSE if(ratio < threshold, 'success', 'error')
    END AS status
FROM (
    SELECT w.*, t.target AS metric,
        coalesce(c.text, if(t.target LIKE 'COUNT%', '0', NULL))::BIGINT AS current_value,
        coalesce(b.text, if(t.target LIKE 'COUNT%', '0', NULL))::BIGINT AS baseline_value
    FROM (SELECT *, unnest([false, true]) AS by_deadline FROM watches) w
    JOIN watch_targets t USING (watch_id)
    LEFT JOIN watch_metrics c ON c.watch_id = w.watch_id AND c.by_deadline = w.by_deadline AND c.metric = t.target
        AND c.ds = w.check_day::TEXT
    LEFT JOIN watch_metrics b ON b.watch_id = w.watch_id AND b.by_deadline = w.by_deadline AND b.metric = t.target
        AND b.ds = (w.check_day - abs(coalesce(w.days_back, 7)))::TEXT
    WHERE w.kind IN ('interval_ratio', 'interval_diff')
        AND t.target IN ('COUNT(*)', 'COUNT(DISTINCT name)', 'SUM(value)', 'MIN(value)')
)
