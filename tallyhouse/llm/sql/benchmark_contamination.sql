-- Every window of every item, held against every place in every document.
WITH items AS (
    SELECT item_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words,
           least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[n : n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM items
), passages AS (
    SELECT document_no, width, place, string_agg(word, ' ') OVER ahead AS passage
    FROM (SELECT document_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words),
         (SELECT DISTINCT width FROM items)
    WINDOW ahead AS (PARTITION BY document_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
), hits AS (
    SELECT document_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT document_no, item_id, unnest(range(place, place + width)) AS word_no
          FROM passages JOIN item_windows USING (width, passage))
    GROUP BY ALL
)
SELECT d.doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM documents d
JOIN document_words w ON d.doc_id IS NOT DISTINCT FROM w.doc_id AND d.text IS NOT DISTINCT FROM w.text
LEFT JOIN hits USING (document_no)
