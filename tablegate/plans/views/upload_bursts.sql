-- The bursts of arrivals of every quiet watch, each judged as if it were closed.
WITH arrivals AS (
    SELECT w.watch_id, to_seconds(greatest(coalesce(w.period_s, 3600), 0)) AS period,
        coalesce(w.min_objects, 1) AS needed, o.object_key, min(o.modified_at) AS arrived_at
    FROM watches w JOIN store_objects o ON o.bucket = w.scope AND starts_with(o.object_key, w.subject)
    WHERE w.kind IN ('quiet_count', 'quiet_set')
    GROUP BY ALL
), marked AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY watch_id ORDER BY arrived_at) + period AS opens
    FROM arrivals
)
SELECT watch_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS object_count,
    if(count(*) >= needed, 'success', 'error') AS status, max(arrived_at) + period AS closes_at
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY watch_id ORDER BY arrived_at) AS burst FROM marked)
GROUP BY watch_id, period, needed, burst
