WITH counted(batch_no, attribute) AS (
    SELECT 1, if(action_type LIKE '%ACCT', 'CA_', 'C_') || action_type FROM customer_actions
    UNION ALL SELECT batch_no, 'C_DOB_TO' FROM customer_submissions WHERE too_early
    UNION ALL SELECT batch_no, 'C_DOB_TY' FROM customer_submissions WHERE too_late
    UNION ALL SELECT batch_no, 'C_TIER_INV' FROM customer_submissions
              WHERE tier NOT IN ('1', '2', '3') OR tier IS NULL AND action_type <> 'UPDCUST'
    UNION ALL SELECT batch_no, 'C_INACT' FROM change_records WHERE feed = 'Customer' AND st_id = 'INAC'
    UNION ALL SELECT batch_no,
        CASE WHEN feed = 'Customer' AND cdc_flag = 'I' THEN 'C_NEW'
             WHEN feed = 'Customer' AND cdc_flag = 'U' AND coalesce(st_id, '') <> 'INAC' THEN 'C_UPDCUST'
             WHEN feed = 'Account' AND cdc_flag = 'I' THEN 'CA_ADDACCT'
             WHEN feed = 'Account' AND cdc_flag = 'U' AND st_id = 'ACTV' THEN 'CA_UPDACCT'
             WHEN feed = 'Account' AND cdc_flag = 'U' AND st_id = 'INAC' THEN 'CA_CLOSEACCT' END
    FROM change_records
), due AS (
    SELECT batch_no, unnest(['C_NEW', 'C_UPDCUST', 'C_INACT', 'C_DOB_TO', 'C_DOB_TY', 'C_TIER_INV',
                             'CA_ADDACCT', 'CA_UPDACCT', 'CA_CLOSEACCT']) AS attribute
    FROM batch_dates
)
SELECT batch_no, if(starts_with(attribute, 'CA_'), 'DimAccount', 'DimCustomer') AS data_set, attribute,
       count(counted.batch_no) AS total
FROM due LEFT JOIN counted USING (batch_no, attribute) GROUP BY ALL
