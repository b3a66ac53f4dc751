SELECT batch_no, 'PCR' AS message_type, NULL AS message_source, unnest(['start', 'end']) AS message_text,
       NULL AS message_data
FROM batch_dates
UNION ALL
SELECT 1, 'Status', 'Prospect', 'Inserted rows', count(DISTINCT agency_id)::VARCHAR FROM prospects WHERE batch_no = 1
UNION ALL
SELECT batch_no, 'Status', 'Prospect', unnest(['Source rows', 'Inserted rows', 'Updated rows']), unnest([
           (SELECT count(*) FROM prospects p WHERE p.batch_no = b.batch_no),
           (SELECT count(*) FROM prospect_change_classes c WHERE c.batch_no = b.batch_no AND change_class = 'new'),
           (SELECT count(*) FROM prospect_change_classes c WHERE c.batch_no = b.batch_no AND change_class = 'changed')
       ])::VARCHAR
FROM batch_dates b WHERE batch_no > 1
UNION ALL SELECT batch_no, 'Alert', 'DimCustomer', message_text, message_data FROM customer_alerts
UNION ALL SELECT batch_no, 'Alert', 'DimCompany', message_text, message_data FROM company_rating_alerts
UNION ALL SELECT batch_no, 'Alert', 'DimTrade', message_text, message_data FROM trade_charge_alerts
UNION ALL SELECT batch_no, 'Alert', 'FactMarketHistory', message_text, message_data FROM no_earnings_alerts
