SELECT batch_no, data_set, attribute, declared, total AS counted, total - declared AS difference,
       CASE WHEN total = declared THEN 'match' WHEN total <> declared THEN 'mismatch'
            WHEN declared IS NULL THEN 'not_declared' ELSE 'not_counted' END AS outcome
FROM (
    SELECT batch_no, data_set, attribute, sum(int_value)::BIGINT AS declared FROM audit_files_load
    WHERE batch_no IS NOT NULL AND data_set IS NOT NULL AND int_value IS NOT NULL
      AND NOT regexp_matches(attribute, '(_DUP|_ID_HIST)$')
    GROUP BY ALL
) FULL JOIN (
    SELECT * FROM audit_customer_account_counts UNION ALL SELECT * FROM audit_feed_counts
) USING (batch_no, data_set, attribute)
