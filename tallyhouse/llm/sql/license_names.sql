-- Where each document names one of the three common license families word for word.
WITH phrases (phrase, label) AS (
    VALUES (['mit', 'license'], 'mit'), (['apache', 'license'], 'apache'), (['general', 'public', 'license'], 'gpl')
), places AS (
    SELECT document_no, label, place - 1 AS place
    FROM (SELECT document_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words)
    JOIN phrases ON word = phrase[1]
    JOIN document_words USING (document_no)
    WHERE words[place : place + len(phrase) - 1] = phrase
), named AS (
    SELECT document_no, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places
    GROUP BY ALL
)
SELECT d.doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM documents d
JOIN document_words w ON d.doc_id IS NOT DISTINCT FROM w.doc_id AND d.text IS NOT DISTINCT FROM w.text
LEFT JOIN named USING (document_no)
