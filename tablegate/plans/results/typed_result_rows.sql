WITH page_rows AS (
    SELECT job_id, page_no, generate_subscripts(all_rows, 1) AS row_no,
        list_transform(json_extract(page, '$.schema.fields[*]'), lambda field: field ->> 'name') AS names,
        list_transform(json_extract(unnest(all_rows), '$.f[*]'), lambda cell: cell ->> 'v') AS cells
    FROM (SELECT *, json_extract(page, '$.rows[*]') AS all_rows FROM page_documents)
)
SELECT job_id, page_no::INT AS page_no, row_no::INT AS row_no,
    try_cast(cells[list_position(names, 'ds')] AS DATE) AS ds,
    cells[list_position(names, 'name')] AS name,
    try_cast(regexp_extract(cells[list_position(names, 'value')], '^[+-]?\d+$') AS BIGINT) AS value,
    try_cast(regexp_extract(cells[list_position(names, 'share')], '^[-+.eE\d]+$') AS DOUBLE) AS share,
    try_cast(regexp_extract(cells[list_position(names, 'is_full')], '^(true|false)$') AS BOOLEAN) AS is_full,
    len([name FOR name IN ['ds', 'name', 'value', 'share', 'is_full'] IF list_contains(names, name)]) AS declared_fields
FROM page_rows
