WITH named(source_column, dimension, member, happened) AS (
    SELECT 'trades.t_ca_id', 'account', t_ca_id::VARCHAR, t_dts::DATE FROM trades
    UNION ALL SELECT 'cash_transactions.ct_ca_id', 'account', ct_ca_id::VARCHAR, ct_dts::DATE FROM cash_transactions
    UNION ALL SELECT 'watch_history.w_c_id', 'customer', w_c_id::VARCHAR, w_dts::DATE FROM watch_history
    UNION ALL SELECT 'trades.t_s_symb', 'security', t_s_symb, t_dts::DATE FROM trades
    UNION ALL SELECT 'daily_market.dm_s_symb', 'security', dm_s_symb, dm_date FROM daily_market
    UNION ALL SELECT 'watch_history.w_s_symb', 'security', w_s_symb, w_dts::DATE FROM watch_history
), known(dimension, member, known_from) AS (
    SELECT 'account', account_id::VARCHAR, min(effective_date) FROM inc_account_merge GROUP BY ALL
    UNION ALL SELECT 'customer', customer_id::VARCHAR, min(effective_date) FROM inc_customer_merge GROUP BY ALL
    UNION ALL SELECT 'security', symbol, min(effective_date) FROM dim_security_load GROUP BY ALL
)
SELECT source_column, member, known_from, count(*) AS row_count, min(happened) AS earliest_date
FROM named JOIN known USING (dimension, member) WHERE happened < known_from GROUP BY ALL
