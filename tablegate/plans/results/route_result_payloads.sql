SELECT DISTINCT write_id, coalesce(strlen(value_json), 0) AS value_bytes,
    if(value_bytes < 4096, 'table', 'stage') AS tier,
    'warehouse://local.example?&' || if(tier = 'table', 'table=DB.APP.RESULTS', 'stage=DB.APP.FILES')
        || '&key=' || concat_ws('/', dag_id, task_id, run_id, result_key) || if(tier = 'table', '', '.json')
        || if(map_index <> -1, '&map_index=' || map_index, '') AS uri
FROM task_results
