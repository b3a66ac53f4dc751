SELECT account_id, tax_year, count(*) AS disposals, sum(abs(sold))::BIGINT AS shares,
       coalesce(sum(sold * price_change) FILTER (days_held <= 365), 0)::DECIMAL(28, 2) AS short_term_gain,
       coalesce(sum(sold * price_change) FILTER (days_held > 365), 0)::DECIMAL(28, 2) AS long_term_gain
FROM (
    SELECT DISTINCT h.seq_no, c.t_ca_id AS account_id, year(c.t_dts)::INTEGER AS tax_year,
           hh_before_qty::BIGINT - hh_after_qty AS sold, c.t_trade_price - o.t_trade_price AS price_change,
           c.t_dts::DATE - o.t_dts::DATE AS days_held
    FROM holding_history h
    JOIN latest_trade_records o ON o.t_id = hh_h_t_id
    JOIN latest_trade_records c ON c.t_id = hh_t_id
    WHERE abs(hh_after_qty::BIGINT) < abs(hh_before_qty::BIGINT) AND price_change IS NOT NULL
) GROUP BY ALL
