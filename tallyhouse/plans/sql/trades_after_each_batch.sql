-- The whole trade dimension as it stands once batch as_of has been applied.
WITH events AS (
    SELECT b.batch_no AS as_of, t.*, min(t.batch_no) OVER (PARTITION BY t_id) AS first_batch
    FROM trades t JOIN batch_dates b ON t.batch_no BETWEEN 2 AND b.batch_no
), lives AS (
    SELECT as_of, t_id, first_batch,
           first(t_s_symb ORDER BY batch_no, seq_no) AS first_symbol,
           first(t_ca_id ORDER BY batch_no, seq_no) AS first_account,
           last(t_dts ORDER BY seq_no)
               FILTER (batch_no = first_batch AND (t_st_id = 'PNDG' OR t_st_id = 'SBMT' AND t_tt_id IN ('TMB', 'TMS')))
                   AS created_at,
           last(t_dts ORDER BY batch_no, seq_no) FILTER (t_st_id IN ('CMPT', 'CNCL')) AS closed_at
    FROM events GROUP BY as_of, t_id, first_batch
), fixed AS (
    SELECT as_of, t_id, closed_at, create_date_key, create_time_key, symbol, security_version, company_id,
           company_version,
           account_id, account_version, customer_id, customer_version, broker_id,
           close_date_key AS stored_close_date, close_time_key AS stored_close_time
    FROM lives JOIN dim_trade_load ON trade_id = t_id
    UNION ALL
    SELECT as_of, t_id, closed_at,
           (SELECT sk_date_id FROM dim_date_load WHERE date_value = created_at::DATE),
           (SELECT sk_time_id FROM dim_time_load WHERE time_value = strftime(created_at, '%H:%M:%S')),
           first_symbol, s.version, company_id, company_version, first_account, a.version, customer_id,
           customer_version,
           broker_id, NULL, NULL
    FROM lives
    LEFT JOIN dim_security_load s ON symbol = first_symbol AND s.is_current
    LEFT JOIN inc_account_merge a ON account_id = first_account AND a.batch_no <= first_batch
    WHERE t_id NOT IN (SELECT trade_id FROM dim_trade_load)
    QUALIFY row_number() OVER (PARTITION BY as_of, t_id ORDER BY a.version DESC) = 1
), latest AS (
    SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY as_of, t_id ORDER BY batch_no DESC, seq_no DESC) = 1
)
SELECT b.batch_no AS as_of, t.* FROM dim_trade_load t JOIN batch_dates b ON true
WHERE NOT EXISTS (SELECT 1 FROM lives WHERE lives.as_of = b.batch_no AND t_id = trade_id)
UNION ALL BY NAME
SELECT f.* EXCLUDE (t_id, closed_at, stored_close_date, stored_close_time), t_id AS trade_id,
       if(closed_at IS NULL, stored_close_date,
          (SELECT sk_date_id FROM dim_date_load WHERE date_value = closed_at::DATE)) AS close_date_key,
       if(closed_at IS NULL, stored_close_time,
          (SELECT sk_time_id FROM dim_time_load WHERE time_value = strftime(closed_at, '%H:%M:%S'))) AS close_time_key,
       (SELECT name FROM code_tables_load WHERE code_table = 'status_type' AND code = t_st_id) AS status,
       (SELECT name FROM code_tables_load WHERE code_table = 'trade_type' AND code = t_tt_id) AS trade_type,
       CASE t_is_cash WHEN '1' THEN true WHEN '0' THEN false END AS cash_flag,
       t_qty AS quantity, t_bid_price AS bid_price, t_exec_name AS executed_by, t_trade_price AS trade_price,
       t_chrg AS fee, t_comm AS commission, t_tax AS tax, batch_no
FROM fixed f JOIN latest USING (as_of, t_id)
