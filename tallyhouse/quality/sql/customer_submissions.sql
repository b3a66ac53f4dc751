SELECT *, dob < batch_date - INTERVAL 100 YEAR AS too_early, dob > batch_date AS too_late
FROM (
    SELECT 1 AS batch_no, action_no AS source_no, action_type, c_id, tier,
           try_cast(regexp_extract(dob, '^\d{4}-\d\d-\d\d$') AS DATE) AS dob
    FROM customer_actions JOIN customer_actions_parse USING (action_no) WHERE action_type IN ('NEW', 'UPDCUST')
    UNION ALL
    SELECT batch_no, seq_no, 'change record', c_id, c_tier::VARCHAR, c_dob FROM change_records WHERE feed = 'Customer'
) LEFT JOIN batch_dates USING (batch_no)
