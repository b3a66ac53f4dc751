WITH active AS (
    SELECT batch_no, upper(concat(last_name, first_name, address_line1, address_line2, postal_code)) AS match_key
    FROM inc_customer_merge WHERE status = 'ACTIVE'
), counted(batch_no, attribute) AS (
    SELECT 1, 'HR_BROKERS' FROM hr_employees WHERE job_code = 314
    UNION ALL SELECT 1, 'FW_' || record_type FROM news_lines
    UNION ALL SELECT batch_no, 'DM_RECORDS' FROM daily_market
    UNION ALL SELECT batch_no, 'WH_RECORDS' FROM watch_history
    UNION ALL SELECT batch_no, 'WH_ACTIVE' FROM watch_history WHERE w_action = 'ACTV'
    UNION ALL SELECT batch_no, 'P_RECORDS' FROM prospects
    UNION ALL SELECT min(batch_no), 'P_NEW' FROM prospects GROUP BY agency_id
    UNION ALL SELECT batch_no, 'P_C_MATCHING' FROM prospect_nameplates p
              WHERE EXISTS (SELECT 1 FROM active a WHERE a.match_key = p.match_key AND a.batch_no <= p.batch_no)
), due AS (
    SELECT 1 AS batch_no, unnest(['DimBroker', 'DimCompany', 'DimSecurity', 'Financial']) AS data_set,
           unnest(['HR_BROKERS', 'FW_CMP', 'FW_SEC', 'FW_FIN']) AS attribute
    UNION ALL
    SELECT batch_no, unnest(['FactMarketHistory', 'FactWatches', 'FactWatches', 'Prospect', 'Prospect', 'Prospect']),
           unnest(['DM_RECORDS', 'WH_RECORDS', 'WH_ACTIVE', 'P_RECORDS', 'P_NEW', 'P_C_MATCHING'])
    FROM batch_dates
)
SELECT batch_no, data_set, attribute, count(counted.batch_no) AS total
FROM due LEFT JOIN counted USING (batch_no, attribute) GROUP BY ALL
