SELECT seq_no, hh_h_t_id AS trade_id, hh_t_id AS current_trade_id, customer_id, customer_version, account_id,
       account_version, symbol, security_version, company_id, company_version, close_date_key AS date_key,
       close_time_key AS time_key, trade_price AS current_price, hh_after_qty AS current_holding, h.batch_no
FROM holding_history h LEFT JOIN dim_trade_load t ON t.trade_id = hh_h_t_id
WHERE h.batch_no = 1
