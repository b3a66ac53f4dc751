-- Each distinct document with its words: A to Z lower-cased, ASCII punctuation and spaces left out.
SELECT DISTINCT doc_id, text,
       regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
       ) AS words,
       dense_rank() OVER (ORDER BY doc_id, text) AS document_no
FROM documents
