-- Every partition watch with each registration that satisfies its clause, or with nulls.
WITH clauses AS (
    SELECT *, regexp_full_match(clause || ',', $$( *\w+ *= *'[^']*' *,)+$$) AS is_valid,
        list_transform(
            regexp_extract_all(clause, $$\w+ *= *'[^']*'$$),
            lambda pair: regexp_extract(pair, '\w+') || '=' || split_part(pair, '''', 2)
        ) AS pairs
    FROM watches WHERE kind = 'partition'
)
SELECT watch_id, is_valid, spec, table_partitions.created_at AS registered_at
FROM clauses
LEFT JOIN table_partitions ON table_schema = coalesce(scope, 'default') AND table_name = subject
    AND list_has_all(string_split(spec, '/'), pairs)
