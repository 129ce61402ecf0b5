WITH days AS (
    SELECT DISTINCT table_schema, table_name, try_cast(text AS DATE) AS day
    FROM (
        SELECT *, list_filter(string_split(spec, '/'), lambda piece: piece LIKE 'ds=%')[1][4:] AS text
        FROM table_partitions
    )
    WHERE length(text) = 10 AND day::TEXT = text
)
SELECT table_schema, table_name, day + 1 AS gap_start,
    lead(day) OVER (PARTITION BY table_schema, table_name ORDER BY day) - 1 AS gap_end,
    (gap_end - day)::INT AS missing_days
FROM days QUALIFY missing_days > 0
