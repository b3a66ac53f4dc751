-- The ten best documents of each benchmark item by BM25 in integers, scoring every document that shares a term.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS text_no,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
           ) AS terms
    FROM texts
), counted AS MATERIALIZED (
    SELECT is_item, id, text_no, n, term, count(*) AS tf
    FROM (SELECT is_item, id, text_no, len(terms) AS n, unnest(terms) AS term FROM worded) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT text_no) AS n_documents, sum(tf) AS n_terms FROM counted WHERE NOT is_item
), postings AS (
    SELECT id, text_no, term, tf, 25 + (75 * n * n_documents) // n_terms AS m,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight
    FROM counted, corpus WHERE NOT is_item
), scored AS (
    SELECT i.id AS item_id, i.text_no AS item_no, p.id AS doc_id,
           sum(i.tf * weight * ((1000000000 * p.tf) // (1000 * p.tf + 8 * m)))::BIGINT AS score
    FROM counted i JOIN postings p USING (term) WHERE i.is_item GROUP BY i.id, i.text_no, p.id, p.text_no
)
SELECT item_id, (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
