SELECT seq_no, 'Invalid trade commission' AS message_text, t_id AS trade_id, t_dts AS event_time, batch_no,
       'T_ID = ' || t_id || ', T_COMM = ' || t_comm AS message_data
FROM trades WHERE t_comm > t_trade_price::DECIMAL(20, 2) * t_qty
UNION
SELECT seq_no, 'Invalid trade fee', t_id, t_dts, batch_no, 'T_ID = ' || t_id || ', T_CHRG = ' || t_chrg
FROM trades WHERE t_chrg > t_trade_price::DECIMAL(20, 2) * t_qty
