WITH traded AS (
    SELECT customer_id, t_s_symb, t_dts
    FROM latest_trade_records JOIN inc_account_merge ON account_id = t_ca_id AND is_current WHERE t_st_id = 'CMPT'
), waits AS (
    SELECT seq_no, w_s_symb AS symbol, min(epoch_us(t_dts) - epoch_us(w_dts)) AS microseconds
    FROM watch_history LEFT JOIN traded
        ON customer_id = w_c_id AND t_s_symb = w_s_symb AND t_dts > w_dts AND t_dts <= w_dts + INTERVAL 720 HOUR
    WHERE w_action = 'ACTV' GROUP BY ALL
)
SELECT symbol, count(*) AS watches, count(microseconds) AS converted, converted / watches AS conversion_rate,
       avg(microseconds) / 3600e6 AS mean_hours_to_trade
FROM waits GROUP BY symbol
