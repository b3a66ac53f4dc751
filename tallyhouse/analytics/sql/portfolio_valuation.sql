WITH lots AS (
    SELECT * FROM holding_history
    QUALIFY row_number() OVER (PARTITION BY hh_h_t_id ORDER BY batch_no DESC, seq_no DESC) = 1
), positions AS (
    SELECT t_ca_id AS account_id, t_s_symb AS symbol, count(*) AS lots, sum(hh_after_qty)::BIGINT AS quantity,
           sum(hh_after_qty * coalesce(t_trade_price, 0)::DECIMAL(20, 2))::DECIMAL(28, 2) AS cost
    FROM lots JOIN latest_trade_records ON t_id = hh_h_t_id WHERE hh_after_qty <> 0 GROUP BY ALL
), prices AS (
    SELECT symbol, max(quote_date) AS price_date, arg_max(dm_close, quote_date) AS close_price
    FROM settled_quotes WHERE dm_close > 0 GROUP BY symbol
)
SELECT *, (quantity * close_price)::DECIMAL(28, 2) AS market_value,
       (market_value - cost)::DECIMAL(28, 2) AS unrealized_gain
FROM positions LEFT JOIN prices USING (symbol)
