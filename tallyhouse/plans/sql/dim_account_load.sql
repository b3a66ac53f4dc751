WITH own AS (
    SELECT action_no, action_type, action_ts, ca_id,
           first_value(c_id) OVER (PARTITION BY ca_id ORDER BY action_no) AS c_id,
           ca_b_id, account_desc, tax_status
    FROM customer_actions JOIN customer_actions_parse USING (action_no)
    WHERE action_type IN ('NEW', 'ADDACCT', 'UPDACCT', 'CLOSEACCT') AND ca_id IS NOT NULL
), events AS (
    SELECT * FROM own WHERE action_type <> 'CLOSEACCT'
    UNION ALL BY NAME
    SELECT action_no, action_type, action_ts, ca_id, c_id FROM own WHERE action_type = 'CLOSEACCT'
    UNION ALL BY NAME
    SELECT DISTINCT a.action_no, a.action_type, a.action_ts, own.ca_id, a.c_id
    FROM customer_actions a JOIN own ON own.c_id = a.c_id AND own.action_no < a.action_no
    WHERE a.action_type = 'INACT'
), versions AS (
    SELECT ca_id AS account_id, row_number() OVER history::INTEGER AS version, c_id AS customer_id,
           last_value(ca_b_id IGNORE NULLS) OVER history AS named_broker,
           last_value(CASE WHEN action_type IN ('NEW', 'ADDACCT') THEN 'ACTIVE'
                           WHEN action_type IN ('CLOSEACCT', 'INACT') THEN 'INACTIVE' END IGNORE NULLS)
                               OVER history AS status,
           nullif(last_value(account_desc IGNORE NULLS) OVER history, '') AS account_desc,
           try_cast(regexp_extract(last_value(tax_status IGNORE NULLS) OVER history, '^ *[-+]?\d+ *$') AS INTEGER)
               AS tax_status,
           lead(action_no) OVER history IS NULL AS is_current, action_ts::DATE AS effective_date,
           lead(action_ts::DATE, 1, DATE '9999-12-31') OVER history AS end_date
    FROM events WINDOW history AS (PARTITION BY ca_id ORDER BY action_no)
)
SELECT account_id, version, customer_id,
       (SELECT c.version FROM dim_customer_load c WHERE c.customer_id = v.customer_id AND c.end_date >= v.end_date
        ORDER BY c.end_date, c.effective_date, c.version LIMIT 1) AS customer_version,
       (SELECT employee_id FROM hr_employees WHERE employee_id = named_broker AND job_code = 314) AS broker_id,
       status, account_desc, tax_status, is_current, 1 AS batch_no, effective_date, end_date
FROM versions v
