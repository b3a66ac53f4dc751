WITH customers AS (
    SELECT customer_id, upper(concat(last_name, first_name, address_line1, address_line2, postal_code)) AS c
    FROM dim_customer_load WHERE is_current AND c <> ''
), listed AS (
    SELECT agency_id, match_key AS p FROM prospect_nameplates
    WHERE batch_no = 1 AND p <> '' AND match_key NOT IN (SELECT c FROM customers)
), close_pairs AS (
    -- The distance function counts bytes, of which a character has up to four.
    SELECT * FROM listed JOIN customers ON if(abs(length(p) - length(c)) <= 1, levenshtein(p, c) <= 4, false)
)
SELECT agency_id, customer_id,
       CASE WHEN length(p) > length(c) THEN 'longer' WHEN length(p) < length(c) THEN 'shorter'
           ELSE 'replaced' END AS edit
FROM close_pairs
WHERE list_bool_or(list_transform(range(greatest(length(p), length(c))), lambda i:
    left(p, i) = left(c, i)
    AND substr(p, i + 1 + (length(p) >= length(c))::INTEGER) = substr(c, i + 1 + (length(c) >= length(p))::INTEGER)))
