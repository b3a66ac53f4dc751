WITH records AS (
    SELECT c_id AS customer_id, batch_no, seq_no, batch_date AS effective_date, nullif(c_tax_id, '') AS tax_id,
           CASE st_id WHEN 'ACTV' THEN 'ACTIVE' WHEN 'INAC' THEN 'INACTIVE' END AS status,
           nullif(c_l_name, '') AS last_name, nullif(c_f_name, '') AS first_name,
           nullif(c_m_name, '') AS middle_initial,
           CASE WHEN upper(c_gndr) IN ('F', 'M') THEN upper(c_gndr) WHEN c_gndr <> '' THEN 'U' END AS gender,
           c_tier AS tier, c_dob AS dob, nullif(c_adline1, '') AS address_line1, nullif(c_adline2, '') AS address_line2,
           nullif(c_zipcode, '') AS postal_code, nullif(c_city, '') AS city, nullif(c_state_prov, '') AS state_prov,
           nullif(c_ctry, '') AS country,
           list_transform([c_phone_1, c_phone_2, c_phone_3], lambda p:
               CASE WHEN coalesce(p.c_local, '') = '' THEN NULL
                    WHEN coalesce(p.c_area_code, '') = '' THEN concat(p.c_local, p.c_ext)
                    WHEN coalesce(p.c_ctry_code, '') = '' THEN concat('(', p.c_area_code, ') ', p.c_local, p.c_ext)
                    ELSE concat('+', p.c_ctry_code, ' (', p.c_area_code, ') ', p.c_local, p.c_ext) END) AS phones,
           phones[1] AS phone1, phones[2] AS phone2, phones[3] AS phone3,
           nullif(c_prim_email, '') AS email1, nullif(c_alt_email, '') AS email2,
           n.name AS national_tax_name, n.rate AS national_tax_rate, l.name AS local_tax_name, l.rate AS local_tax_rate,
           CASE WHEN seq_no = max(seq_no) OVER (PARTITION BY c_id, batch_no)
                THEN upper(concat(c_l_name, c_f_name, c_adline1, c_adline2, c_zipcode)) END AS match_key
    FROM change_records JOIN batch_dates USING (batch_no)
    LEFT JOIN code_tables_load n ON n.code_table = 'tax_rate' AND n.code = c_nat_tx_id
    LEFT JOIN code_tables_load l ON l.code_table = 'tax_rate' AND l.code = c_lcl_tx_id
    WHERE feed = 'Customer'
), merged AS (
    SELECT * FROM dim_customer_load
    UNION ALL BY NAME
    SELECT * EXCLUDE (phones, match_key) FROM records LEFT JOIN prospect_by_match_key USING (batch_no, match_key)
)
SELECT * EXCLUDE (seq_no) REPLACE (
           row_number() OVER history::INTEGER AS version, lead(batch_no) OVER history IS NULL AS is_current,
           lead(effective_date, 1, DATE '9999-12-31') OVER history AS end_date)
FROM merged WINDOW history AS (PARTITION BY customer_id ORDER BY batch_no, merged.version, seq_no)
