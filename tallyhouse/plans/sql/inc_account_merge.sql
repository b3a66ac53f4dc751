WITH merged AS (
    SELECT * FROM dim_account_load
    UNION ALL BY NAME
    SELECT ca_id AS account_id, c_id AS customer_id, batch_no, seq_no, batch_date AS effective_date,
           (SELECT max(version) FROM inc_customer_merge c WHERE c.customer_id = c_id AND c.batch_no <= r.batch_no)
               AS customer_version,
           (SELECT employee_id FROM hr_employees WHERE employee_id = ca_b_id AND job_code = 314) AS broker_id,
           CASE st_id WHEN 'ACTV' THEN 'ACTIVE' WHEN 'INAC' THEN 'INACTIVE' END AS status,
           nullif(ca_name, '') AS account_desc, ca_tax_st AS tax_status
    FROM change_records r JOIN batch_dates USING (batch_no)
    WHERE feed = 'Account' AND ca_id IS NOT NULL
)
SELECT * EXCLUDE (seq_no) REPLACE (
           row_number() OVER history::INTEGER AS version, lead(batch_no) OVER history IS NULL AS is_current,
           lead(effective_date, 1, DATE '9999-12-31') OVER history AS end_date)
FROM merged WINDOW history AS (PARTITION BY account_id ORDER BY batch_no, merged.version, seq_no)
