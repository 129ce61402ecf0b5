SELECT row_number() OVER (ORDER BY line_id)::INT AS sample_no, line_id, label,
    f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4
FROM model_lines
