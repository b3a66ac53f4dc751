WITH listed AS (
    SELECT * FROM trades WHERE batch_no = 1 QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY seq_no) = 1
), lives AS (
    SELECT t_id, arg_min(th_dts, line_no)::DATE AS first_day,
           arg_max(th_dts, line_no) FILTER (th_st_id = 'PNDG' OR th_st_id = 'SBMT' AND t_tt_id IN ('TMB', 'TMS'))
               AS created_at,
           arg_max(th_dts, line_no) FILTER (th_st_id IN ('CMPT', 'CNCL')) AS closed_at
    FROM listed JOIN trade_history ON th_t_id = t_id GROUP BY t_id
), versioned AS (
    SELECT *,
           (SELECT max(version) FROM dim_security_load WHERE symbol = t_s_symb AND effective_date <= first_day)
               AS security_version,
           (SELECT max(version) FROM dim_account_load WHERE account_id = t_ca_id AND effective_date <= first_day)
               AS account_version
    FROM listed JOIN lives USING (t_id)
)
SELECT t_id AS trade_id,
       (SELECT sk_date_id FROM dim_date_load WHERE date_value = created_at::DATE) AS create_date_key,
       (SELECT sk_time_id FROM dim_time_load WHERE time_value = strftime(created_at, '%H:%M:%S')) AS create_time_key,
       (SELECT sk_date_id FROM dim_date_load WHERE date_value = closed_at::DATE) AS close_date_key,
       (SELECT sk_time_id FROM dim_time_load WHERE time_value = strftime(closed_at, '%H:%M:%S')) AS close_time_key,
       (SELECT name FROM code_tables_load WHERE code_table = 'status_type' AND code = t_st_id) AS status,
       (SELECT name FROM code_tables_load WHERE code_table = 'trade_type' AND code = t_tt_id) AS trade_type,
       CASE t_is_cash WHEN '1' THEN true WHEN '0' THEN false END AS cash_flag,
       t_s_symb AS symbol, security_version, s.company_id, s.company_version,
       t_ca_id AS account_id, account_version, a.customer_id, a.customer_version, a.broker_id,
       t_qty AS quantity, t_bid_price AS bid_price, t_exec_name AS executed_by, t_trade_price AS trade_price,
       t_chrg AS fee, t_comm AS commission, t_tax AS tax, t.batch_no
FROM versioned t
LEFT JOIN dim_security_load s ON s.symbol = t_s_symb AND s.version = security_version
LEFT JOIN dim_account_load a ON a.account_id = t_ca_id AND a.version = account_version
