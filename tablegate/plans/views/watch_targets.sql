-- The distinct non-null targets of every watch.
SELECT DISTINCT * FROM (SELECT watch_id, kind, scope, unnest(targets) AS target FROM watches)
WHERE target IS NOT NULL
