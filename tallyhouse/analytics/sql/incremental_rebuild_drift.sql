SELECT symbol, quote_date, batch_no, s.high_52w AS stored_high, r.high_52w AS rebuilt_high,
       s.low_52w AS stored_low, r.low_52w AS rebuilt_low
FROM (
    SELECT * FROM market_history
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY batch_no DESC, seq_no DESC) = 1
) s JOIN restated_52_week_extremes r USING (symbol, quote_date)
WHERE stored_high IS DISTINCT FROM rebuilt_high OR stored_low IS DISTINCT FROM rebuilt_low
