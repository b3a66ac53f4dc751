SELECT dm_s_symb AS symbol, dm_date AS quote_date, dm_close, dm_high, dm_low, batch_no, seq_no FROM daily_market
QUALIFY row_number() OVER (PARTITION BY dm_s_symb, dm_date ORDER BY batch_no DESC, seq_no DESC) = 1
