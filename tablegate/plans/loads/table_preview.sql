SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY row_id)::INT AS row_no, value, name
FROM (SELECT DISTINCT * FROM measurements)
QUALIFY row_no <= 10
