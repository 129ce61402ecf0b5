-- Every wildcard that a watch uses, glob segments included, as a regular expression.
SELECT pattern, coalesce(array_to_string(list_transform(
    regexp_extract_all(pattern, '(?s)\[(?:!.|[^!])[^\]]*\]|.'),
    lambda token: CASE
        WHEN token = '*' THEN '[\s\S]*'
        WHEN token = '?' THEN '[\s\S]'
        WHEN length(token) = 1 THEN printf('\x{%x}', unicode(token))
        -- No text holds a lone surrogate, which keeps an empty set well-formed.
        ELSE if(token LIKE '[!%', '[^', '[') || '\x{d800}' || array_to_string(list_transform(
            regexp_extract_all(token[if(token LIKE '[!%', 3, 2):-2], '(?s).-.|.'),
            lambda item: if(
                item[1] <= item[-1], printf('\x{%x}-\x{%x}', unicode(item[1]), unicode(item[-1])), ''
            )
        ), '') || ']'
    END
), ''), '') AS regex
FROM (
    SELECT target AS pattern FROM watch_targets WHERE kind = 'wildcard'
    UNION SELECT regexp_replace(target, '^store://[^/]+/', '') FROM watch_targets WHERE kind = 'wildcard'
    UNION SELECT pattern FROM watches WHERE kind = 'pickup'
    UNION SELECT unnest(string_split(subject, '/')) FROM watches WHERE kind = 'glob'
)
