-- The typed fields of every nonempty line of the postal feed.
SELECT try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS INT) AS record_number, f[2] AS country, f[3] AS city,
    try_cast(regexp_extract(f[4], '^[+-]?\d+$') AS INT) AS zipcode, f[5] AS state
FROM (
    SELECT list_transform(string_split(text, ','), lambda field: if(field IN ('', '\N'), NULL, field)) AS f
    FROM (SELECT unnest(regexp_split_to_array(line, '[\r\n]')) AS text FROM landing_lines WHERE feed = 'postal')
    WHERE text <> ''
)
