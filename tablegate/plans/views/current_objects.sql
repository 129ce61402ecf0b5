-- The current version of every key.
SELECT * FROM store_objects
QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY modified_at DESC, version_id DESC) = 1
