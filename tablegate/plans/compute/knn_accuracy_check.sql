SELECT l.label, count(*) AS line_count, count(*) FILTER (predicted_label = l.label) AS correct_count,
    correct_count / line_count AS recall, if(recall >= 0.85, 'success', 'error') AS status
FROM feature_lines l LEFT JOIN line_predictions USING (line_id)
WHERE feed = 'train' GROUP BY l.label
