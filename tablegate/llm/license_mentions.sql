WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(w))) AS place, unnest([
        CASE
            WHEN w[i : i + 1] = ['cc', 'by'] THEN 'cc-by'
            WHEN w[i : i + 2] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN w[i : i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved'
        END FOR i IN range(1, len(w) + 1)
    ]) AS label
    FROM words
)
SELECT doc_id, any_value(len(w)) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id
