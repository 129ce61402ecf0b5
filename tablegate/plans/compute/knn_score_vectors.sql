WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), model AS (
    SELECT * FROM usable WHERE label IS NOT NULL ORDER BY md5(vec_id::TEXT) LIMIT 256
), nearest AS (
    SELECT q.vec_id, m.vec_id AS model_id, m.label,
        row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.v, m.v), m.vec_id) AS place
    FROM usable q JOIN model m ON true
    QUALIFY place <= 3
), voted AS (
    SELECT vec_id, label AS predicted_label, count(*)::INT AS votes FROM nearest GROUP BY vec_id, label
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY votes DESC, label) = 1
)
SELECT vec_id, predicted_label, votes, nearest_id
FROM embeddings
LEFT JOIN voted USING (vec_id)
LEFT JOIN (SELECT vec_id, model_id AS nearest_id FROM nearest WHERE place = 1) USING (vec_id)
