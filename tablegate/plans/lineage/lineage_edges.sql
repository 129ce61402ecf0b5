SELECT DISTINCT job_id, direction, table_name FROM table_uses
