WITH due AS (
    SELECT t_id AS trade_id, t_ca_id AS account_id, t_dts,
           (if(is_sell = 1, 1, -1) * t_trade_price::DECIMAL(20, 2) * t_qty
            - coalesce(t_chrg, 0) - coalesce(t_comm, 0) - coalesce(t_tax, 0))::DECIMAL(20, 2) AS expected_amount
    FROM latest_trade_records LEFT JOIN code_tables_load ON code_table = 'trade_type' AND code = t_tt_id
    WHERE t_st_id = 'CMPT' AND t_trade_price IS NOT NULL
)
SELECT trade_id, account_id, expected_amount, min(ct_dts) AS settled_at,
       CASE WHEN settled_at IS NULL THEN 'missing' WHEN settled_at <= t_dts + INTERVAL 72 HOUR THEN 'on_time'
            ELSE 'late' END AS outcome
FROM due LEFT JOIN cash_transactions
    ON ct_ca_id = account_id AND ct_amt = expected_amount AND ct_dts BETWEEN t_dts AND t_dts + INTERVAL 720 HOUR
GROUP BY trade_id, account_id, expected_amount, t_dts
