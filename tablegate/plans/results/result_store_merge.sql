SELECT * EXCLUDE (written_at, value_json), if(strlen(value_json) >= 4096, 'stage', 'table') AS tier, value_json
FROM last_writes
