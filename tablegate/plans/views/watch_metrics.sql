-- Every check's metrics per ds of its dataset, as text: of all rows, and of those loaded by its deadline.
SELECT watch_id, by_deadline, ds, unnest(names) AS metric, unnest(texts) AS text
FROM (
    SELECT watch_id, by_deadline, ds,
        ['COUNT(*)', 'COUNT(DISTINCT name)', 'SUM(value)', 'MIN(value)', 'MAX(name)'] AS names,
        [count(*)::TEXT, count(DISTINCT name)::TEXT, sum(value)::TEXT, min(value)::TEXT, max(name)] AS texts
    FROM watches JOIN measurements ON dataset = scope, (VALUES (false), (true)) ways(by_deadline)
    WHERE ds IN (check_day::TEXT, (check_day - abs(coalesce(days_back, 7)))::TEXT)
        AND (NOT by_deadline OR loaded_at <= created_at + to_seconds(timeout_s))
    GROUP BY watch_id, by_deadline, ds
)
