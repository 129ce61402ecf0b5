SELECT line_id, line_id IN (SELECT line_id FROM feature_lines) AS is_valid, predicted_label
FROM landing_lines LEFT JOIN line_predictions USING (line_id)
WHERE feed = 'score'
