WITH named(source_column, dimension, missing_value, batch_no) AS (
    SELECT 'trades.t_ca_id', 'account', t_ca_id::VARCHAR, batch_no FROM trades
    UNION ALL SELECT 'cash_transactions.ct_ca_id', 'account', ct_ca_id::VARCHAR, batch_no FROM cash_transactions
    UNION ALL SELECT 'watch_history.w_c_id', 'customer', w_c_id::VARCHAR, batch_no FROM watch_history
    UNION ALL SELECT 'trades.t_s_symb', 'security', t_s_symb, batch_no FROM trades
    UNION ALL SELECT 'daily_market.dm_s_symb', 'security', dm_s_symb, batch_no FROM daily_market
    UNION ALL SELECT 'watch_history.w_s_symb', 'security', w_s_symb, batch_no FROM watch_history
    UNION ALL SELECT 'holding_history.hh_h_t_id', 'trade', hh_h_t_id::VARCHAR, batch_no FROM holding_history
    UNION ALL SELECT 'holding_history.hh_t_id', 'trade', hh_t_id::VARCHAR, batch_no FROM holding_history
), known(dimension, missing_value) AS (
    SELECT 'account', account_id::VARCHAR FROM inc_account_merge
    UNION SELECT 'customer', customer_id::VARCHAR FROM inc_customer_merge
    UNION SELECT 'security', symbol FROM dim_security_load
    UNION SELECT 'trade', trade_id::VARCHAR FROM inc_trade_upsert
)
SELECT source_column, missing_value, count(*) AS row_count, min(batch_no) AS first_batch_no
FROM named ANTI JOIN known USING (dimension, missing_value) GROUP BY ALL
