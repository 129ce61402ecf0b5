SELECT check_name, cell_position, number_value::DOUBLE AS number_value, text_value, passes IS true AS passed,
    if(bool_and(passes IS true) OVER (PARTITION BY check_name), 'success', 'error') AS status
FROM (
    SELECT *, CASE check_name
        WHEN 'orphans' THEN number_value = 0
        WHEN 'quantity' THEN number_value BETWEEN 22.5 AND 27.5
        WHEN 'commonest' THEN text_value = 'P'
        ELSE number_value <> 0 OR text_value <> ''
    END AS passes
    FROM (
        SELECT 'filled', 1, count(*), NULL FROM lineitem
        UNION ALL SELECT 'filled', 2, min(l_discount), NULL FROM lineitem
        UNION ALL SELECT 'filled', 3, NULL, max(l_returnflag) FROM lineitem
        UNION ALL SELECT 'orphans', 1, count(*), NULL FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
        UNION ALL SELECT 'orphans', 2, count(*), NULL FROM orders ANTI JOIN customer ON o_custkey = c_custkey
        UNION ALL SELECT 'quantity', 1, avg(l_quantity), NULL FROM lineitem
        UNION ALL SELECT 'commonest', 1, NULL, (
            SELECT o_orderstatus FROM orders WHERE o_orderstatus IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )
        UNION ALL SELECT 'refunds', 1, min(o_orderkey), NULL FROM orders WHERE o_totalprice < 0
    ) cells(check_name, cell_position, number_value, text_value)
)
