WITH watches AS (
    SELECT *, (SELECT min(c.w_dts) FROM watch_history c
               WHERE c.batch_no = 1 AND c.w_action = 'CNCL' AND c.w_c_id = w.w_c_id AND c.w_s_symb = w.w_s_symb
                 AND (c.w_dts, c.seq_no) > (w.w_dts, w.seq_no)) AS removed_at
    FROM watch_history w WHERE batch_no = 1 AND w_action = 'ACTV'
)
SELECT seq_no, w_c_id AS customer_id,
       (SELECT max(version) FROM dim_customer_load c WHERE c.customer_id = w_c_id AND effective_date <= w_dts)
           AS customer_version,
       w_s_symb AS symbol,
       (SELECT max(version) FROM dim_security_load s WHERE s.symbol = w_s_symb AND effective_date <= w_dts)
           AS security_version,
       (SELECT sk_date_id FROM dim_date_load WHERE date_value = w_dts::DATE) AS placed_date_key,
       (SELECT sk_date_id FROM dim_date_load WHERE date_value = removed_at::DATE) AS removed_date_key, batch_no
FROM watches
