-- Every truthy, value and tolerance watch with each of its metrics; one null metric if it has none.
SELECT *,
    if(regexp_full_match(text, decimal_form), try_cast(text AS DOUBLE), NULL) AS number,
    if(regexp_full_match(pass_value, decimal_form), try_cast(pass_value AS DOUBLE), NULL) AS expected
FROM (
    SELECT w.watch_id, w.by_deadline, w.kind, w.pass_value, coalesce(w.tolerance, 0) AS tolerance, t.target AS metric,
        coalesce(m.text, if(t.target LIKE 'COUNT%', '0', NULL)) AS text,
        ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS decimal_form
    FROM (SELECT *, unnest([false, true]) AS by_deadline FROM watches) w
    LEFT JOIN watch_targets t ON t.watch_id = w.watch_id
        AND t.target IN ('COUNT(*)', 'COUNT(DISTINCT name)', 'SUM(value)', 'MIN(value)', 'MAX(name)')
    LEFT JOIN watch_metrics m ON m.watch_id = w.watch_id AND m.by_deadline = w.by_deadline
        AND m.ds = w.check_day::TEXT AND m.metric = t.target
    WHERE w.kind IN ('truthy', 'value', 'tolerance')
)
