SELECT watch_id, pattern, object_key, size FROM wildcard_matches
