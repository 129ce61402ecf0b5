-- The fewest edges from every table that a job used to every table that it leads to, itself included.
WITH RECURSIVE reached(origin, node, hops) USING KEY (origin, node) AS (
    SELECT DISTINCT table_name, table_name, 0 FROM table_uses
    UNION ALL
    SELECT DISTINCT r.origin, f.target, r.hops + 1
    FROM reached r JOIN table_flows f ON f.source = r.node
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached k WHERE k.origin = r.origin AND k.node = f.target)
)
SELECT * FROM reached
