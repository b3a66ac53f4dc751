WITH requests AS (
    SELECT 'account' AS kind, t_ca_id::VARCHAR AS member, t_dts::DATE AS as_of_date FROM trades WHERE batch_no > 1
    UNION SELECT 'security', t_s_symb, t_dts::DATE FROM trades WHERE batch_no > 1
), history AS (
    SELECT 'account' AS kind, account_id::VARCHAR AS member, balance_date AS day, batch_no, 0 AS seq_no,
           cash AS amount, cash AS high, cash AS low
    FROM (SELECT * FROM fact_cash_balances_load UNION ALL SELECT * FROM inc_cash_balances)
    UNION ALL SELECT 'security', dm_s_symb, dm_date, batch_no, seq_no, dm_close, dm_high, dm_low FROM daily_market
)
SELECT r.*, count(day) AS history_rows, max(day) AS last_date,
       last(amount ORDER BY day, batch_no, seq_no) AS last_amount, max(high) AS highest, min(low) AS lowest
FROM requests r LEFT JOIN history h
  ON r.kind = h.kind AND r.member = h.member AND day <= as_of_date AND (r.kind = 'account' OR day >= as_of_date - 364)
GROUP BY ALL
