-- An edge from every table that a job read to another that it wrote.
SELECT DISTINCT i.table_name AS source, o.table_name AS target
FROM table_uses i JOIN table_uses o USING (job_id)
WHERE i.direction = 'input' AND o.direction = 'output' AND i.table_name <> o.table_name
