SELECT *, row_number() OVER (ORDER BY batch_no, customer_id, source_no) - 1 AS surrogate_key
FROM (
    SELECT 1 AS batch_no, action_no AS source_no, c_id AS customer_id
    FROM customer_actions WHERE action_type IN ('NEW', 'UPDCUST', 'INACT')
    UNION ALL
    SELECT batch_no, seq_no, c_id FROM change_records WHERE feed = 'Customer'
)
