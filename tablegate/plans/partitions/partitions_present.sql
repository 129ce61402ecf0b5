SELECT watch_id, if(is_valid, count(DISTINCT spec), NULL) AS match_count,
    CASE WHEN match_count > 0 THEN 'success' WHEN match_count = 0 THEN 'pending' ELSE 'error' END AS status
FROM clause_matches GROUP BY watch_id, is_valid
