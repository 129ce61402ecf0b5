-- For every valid line, the commonest label among the three nearest other model lines.
SELECT line_id, label, if(votes[2] = votes[3], votes[2], votes[1]) AS predicted_label
FROM (
    SELECT q.line_id, q.label, list_sort(min_by(m.label, (
        (q.f[1] - m.f[1]) ** 2 + (q.f[2] - m.f[2]) ** 2 + (q.f[3] - m.f[3]) ** 2 + (q.f[4] - m.f[4]) ** 2, m.line_id
    ), 3)) AS votes
    FROM feature_lines q JOIN model_lines m ON m.line_id <> q.line_id
    GROUP BY ALL
)
