WITH parameters AS (
    SELECT DISTINCT entry_id, input_uri, string_split(regexp_extract(input_uri, '(?s)\?(.*)', 1), '&') AS pairs
    FROM task_runs WHERE input_uri IS NOT NULL
), parsed AS (
    SELECT entry_id,
        len(list_filter(pairs, lambda p: starts_with(p, 'table='))) > 0 AS has_table,
        len(list_filter(pairs, lambda p: starts_with(p, 'stage='))) > 0 AS has_stage,
        string_split(list_filter(pairs, lambda p: starts_with(p, 'key='))[1][5:], '/') AS parts,
        coalesce(list_filter(pairs, lambda p: starts_with(p, 'map_index='))[1][11:], '-1') AS index_text,
        try_cast(regexp_extract(index_text, '^[+-]?\d+$') AS INT) AS instance,
        starts_with(input_uri, 'warehouse://') AND (has_table OR has_stage) AND len(parts) = 4
            AND instance IS NOT NULL AS is_valid
    FROM parameters
)
SELECT entry_id, if(is_valid, if(write_id IS NULL, 'missing', 'found'), 'invalid') AS outcome, write_id, value_json
FROM parsed
LEFT JOIN last_writes ON map_index = if(is_valid, instance, NULL)
    AND dag_id = parts[1] AND task_id = parts[2] AND run_id = parts[3]
    AND result_key = if(has_stage, regexp_replace(parts[4], '\.json$', ''), parts[4])
