SELECT t_id AS trade_id, t_s_symb AS symbol, t_trade_price AS trade_price, quote_date, dm_close AS close_price,
       (t_trade_price - dm_close)::DOUBLE / dm_close::DOUBLE AS deviation,
       abs(t_trade_price - dm_close) > dm_close * 0.1 AS off_market
FROM latest_trade_records
ASOF LEFT JOIN (SELECT * FROM settled_quotes WHERE dm_close > 0) q ON q.symbol = t_s_symb AND t_dts::DATE >= quote_date
WHERE t_st_id = 'CMPT' AND t_trade_price IS NOT NULL
