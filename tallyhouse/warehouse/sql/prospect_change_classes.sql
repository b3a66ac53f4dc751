WITH cells AS (
    SELECT * FROM (
        SELECT agency_id, batch_no,
               COLUMNS(* EXCLUDE (agency_id, batch_no, first_name, middle_initial, match_key,
                   marketing_nameplate))::VARCHAR
        FROM tagged_prospects
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (agency_id, batch_no))))
), compared AS (
    SELECT *, lag(batch_no) OVER earlier IS NULL AS is_new,
           NOT is_new AND cell IS DISTINCT FROM lag(cell) OVER earlier AS differs
    FROM cells WINDOW earlier AS (PARTITION BY agency_id, column_name ORDER BY batch_no)
)
SELECT batch_no, agency_id,
       CASE WHEN bool_or(is_new) THEN 'new' WHEN bool_or(differs) THEN 'changed' ELSE 'unchanged' END AS change_class,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (differs), '') AS changed_columns
FROM compared WHERE batch_no > 1 GROUP BY ALL
