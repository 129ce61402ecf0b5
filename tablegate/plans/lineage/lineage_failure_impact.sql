SELECT node AS table_name, hops, origin AS failed_table
FROM table_distances
WHERE origin IN (
    SELECT table_name FROM table_uses JOIN job_documents USING (job_id) WHERE direction = 'output' AND failed
)
QUALIFY row_number() OVER (PARTITION BY node ORDER BY hops, origin) = 1
