-- Every cell of every result page, converted by its field's type.
WITH page_rows AS (
    SELECT job_id, page_no, fields, generate_subscripts(all_rows, 1) AS row_no, unnest(all_rows) AS one_row
    FROM (
        SELECT *, json_extract(page, '$.rows[*]') AS all_rows, json_extract(page, '$.schema.fields[*]') AS fields
        FROM page_documents
    )
), cells AS (
    SELECT job_id, page_no, row_no, column_no, field ->> 'name' AS column_name, field ->> 'type' AS column_type,
        json_extract(one_row, '$.f[*]')[column_no] ->> 'v' AS v
    FROM (SELECT *, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field FROM page_rows)
)
SELECT * EXCLUDE (v),
    if(column_type = 'INTEGER' AND regexp_full_match(v, '[+-]?\d+'), try_cast(v AS BIGINT), NULL) AS long_value,
    if(
        column_type = 'FLOAT' AND regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
        try_cast(v AS DOUBLE), NULL
    ) AS double_value,
    if(column_type = 'BOOLEAN' AND v IN ('true', 'false'), v = 'true', NULL) AS bool_value,
    if(column_type IN ('INTEGER', 'FLOAT', 'BOOLEAN'), NULL, v) AS text_value
FROM cells
