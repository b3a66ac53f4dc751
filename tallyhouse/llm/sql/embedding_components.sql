-- All pairs of a label compared, and each link followed to its end.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
), comparable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x <> 0 FOR x IN vector])
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS partner
    FROM comparable a JOIN comparable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.row_no <> b.row_no
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached (row_no, vec_id) AS (
    SELECT row_no, vec_id FROM numbered
    UNION
    SELECT partner, vec_id FROM reached JOIN links USING (row_no)
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered
JOIN (SELECT row_no, min(vec_id) AS component_id FROM reached GROUP BY ALL) USING (row_no)
LEFT JOIN (SELECT row_no, count(*) AS n_links FROM links GROUP BY ALL) USING (row_no)
