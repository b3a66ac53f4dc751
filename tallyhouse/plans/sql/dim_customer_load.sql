WITH patches AS (
    SELECT a.action_no, c_id AS customer_id, action_ts::DATE AS effective_date,
           CASE action_type WHEN 'NEW' THEN 'ACTIVE' WHEN 'INACT' THEN 'INACTIVE' END AS status,
           p.* EXCLUDE (action_no, well_formed, account_desc, tax_status)
               REPLACE (nullif(national_tax_code, '') AS national_tax_code,
                   nullif(local_tax_code, '') AS local_tax_code)
    FROM customer_actions a
    LEFT JOIN customer_actions_parse p ON p.action_no = if(action_type = 'INACT', NULL, a.action_no)
    WHERE action_type IN ('NEW', 'UPDCUST', 'INACT')
), filled AS (
    SELECT customer_id, effective_date, row_number() OVER history::INTEGER AS version,
           lead(effective_date, 1, DATE '9999-12-31') OVER history AS end_date,
           lead(action_no) OVER history IS NULL AS is_current,
           nullif(last_value(COLUMNS(* EXCLUDE (action_no, customer_id, effective_date)) IGNORE NULLS) OVER history, '')
    FROM patches WINDOW history AS (PARTITION BY customer_id ORDER BY action_no)
)
SELECT customer_id, version, tax_id, status, last_name, first_name, middle_initial,
       CASE WHEN upper(gender) IN ('F', 'M') THEN upper(gender) WHEN gender IS NOT NULL THEN 'U' END AS gender,
       try_cast(regexp_extract(tier, '^ *[-+]?\d+ *$') AS INTEGER) AS tier,
       try_cast(regexp_extract(dob, '^\d{4}-\d\d-\d\d$') AS DATE) AS dob,
       address_line1, address_line2, postal_code, city, state_prov, country, phone1, phone2, phone3, email1, email2,
       n.name AS national_tax_name, n.rate AS national_tax_rate, l.name AS local_tax_name, l.rate AS local_tax_rate,
       agency_id, credit_rating, net_worth, marketing_nameplate, is_current, 1 AS batch_no, effective_date, end_date
FROM filled
LEFT JOIN code_tables_load n ON n.code_table = 'tax_rate' AND n.code = national_tax_code
LEFT JOIN code_tables_load l ON l.code_table = 'tax_rate' AND l.code = local_tax_code
LEFT JOIN prospect_by_match_key p ON p.batch_no = 1
    AND match_key = if(is_current, upper(concat(last_name, first_name, address_line1, address_line2, postal_code)),
        NULL)
