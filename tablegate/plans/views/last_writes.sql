-- The last write of every result key.
SELECT dag_id, task_id, run_id, coalesce(map_index, -1) AS map_index, result_key, write_id, written_at, value_json
FROM task_results
QUALIFY row_number() OVER (
    PARTITION BY dag_id, task_id, run_id, coalesce(map_index, -1), result_key
    ORDER BY written_at DESC, write_id DESC
) = 1
