SELECT symbol, row_number() OVER history::INTEGER AS version, issue, s.name AS status, r.name, exchange_id,
       company_id, company_version, shares_outstanding, first_trade, first_trade_on_exchange, dividend,
       lead(line_no) OVER history IS NULL AS is_current, 1 AS batch_no, posted_at::DATE AS effective_date,
       lead(posted_at::DATE, 1, DATE '9999-12-31') OVER history AS end_date
FROM security_records_parse r
LEFT JOIN company_by_handle c ON c.company_ref = r.company_ref AND posted_on = posted_at::DATE
LEFT JOIN code_tables_load s ON s.code_table = 'status_type' AND s.code = status_code
WHERE posted_at IS NOT NULL AND symbol <> ''
WINDOW history AS (PARTITION BY symbol ORDER BY file_name, line_no)
