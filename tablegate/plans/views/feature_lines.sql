-- The valid lines of the train and score feeds.
SELECT * FROM (
    SELECT line_id, feed, if(feed = 'train', try_cast(split_part(line, ',', 1) AS INT), NULL) AS label,
        list_transform(string_split(line, ',')[-4:], lambda field: try_cast(field AS DOUBLE)) AS f
    FROM landing_lines
    WHERE feed IN ('train', 'score') AND regexp_full_match(
        if(feed = 'train', line, '0,' || line), ' *[+-]?\d+ *(, *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *){4}'
    )
)
WHERE (feed = 'score' OR label IS NOT NULL) AND len(list_filter(f, lambda x: isfinite(x))) = 4
