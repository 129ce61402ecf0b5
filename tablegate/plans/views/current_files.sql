-- The current objects that have a name, split into folder and name.
SELECT *, regexp_replace(object_key, '[^/]*$', '') AS folder, regexp_extract(object_key, '[^/]*$') AS name
FROM current_objects
WHERE object_key <> '' AND NOT ends_with(object_key, '/')
