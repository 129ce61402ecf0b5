-- Every listing as a sorted set of keys, with the watch's listing before it.
SELECT *, lag(listed) OVER (PARTITION BY watch_id ORDER BY polled_at) AS listed_before
FROM (SELECT watch_id, polled_at, list_sort(list_distinct(list(object_key))) AS listed FROM listing_polls GROUP BY ALL)
