-- Every metric of every dataset and ds that has rows, as text.
SELECT dataset, ds, unnest(names) AS metric, unnest(texts) AS text
FROM (
    SELECT dataset, ds,
        ['COUNT(*)', 'COUNT(DISTINCT name)', 'SUM(value)', 'MIN(value)', 'MAX(name)'] AS names,
        [count(*)::TEXT, count(DISTINCT name)::TEXT, sum(value)::TEXT, min(value)::TEXT, max(name)] AS texts
    FROM measurements GROUP BY dataset, ds
)
