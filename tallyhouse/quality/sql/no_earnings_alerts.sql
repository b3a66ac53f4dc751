SELECT batch_no, seq_no, symbol, quote_date, 'No earnings for company' AS message_text,
       'DM_S_SYMB = ' || symbol AS message_data,
       CASE WHEN security_version IS NULL THEN 'no_security' WHEN company_version IS NULL THEN 'no_company'
            WHEN eps IS NULL THEN 'no_filings' WHEN eps = 0 THEN 'zero_earnings' ELSE 'no_price' END AS cause
FROM market_history WHERE pe_ratio IS NULL
