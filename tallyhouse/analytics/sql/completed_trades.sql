SELECT t.*, calendar_qtr_id, fiscal_year_id
FROM inc_trade_upsert t JOIN dim_date_load ON sk_date_id = close_date_key
WHERE status = (SELECT name FROM code_tables_load WHERE code_table = 'status_type' AND code = 'CMPT')
