SELECT feed, batch_no, key_text, count(*) AS row_count, count(DISTINCT seq_no) AS distinct_records
FROM (
    SELECT 'trades' AS feed, batch_no, t_id::VARCHAR AS key_text, seq_no FROM trades WHERE batch_no = 1
    UNION ALL SELECT 'daily_market', batch_no, dm_s_symb || '|' || dm_date, seq_no FROM daily_market
    UNION ALL SELECT 'holding_history', batch_no, hh_h_t_id || '|' || hh_t_id, seq_no FROM holding_history
    UNION ALL SELECT 'watch_history', batch_no,
                     concat_ws('|', w_c_id, w_s_symb, strftime(w_dts, '%Y-%m-%d %H:%M:%S'), w_action), seq_no
              FROM watch_history
    UNION ALL SELECT 'prospects', batch_no, agency_id, 0 FROM prospects
)
GROUP BY ALL HAVING count(*) > 1
