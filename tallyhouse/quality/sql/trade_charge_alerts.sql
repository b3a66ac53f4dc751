SELECT batch_no, trade_id, message_text, message_data
FROM overcharged_records
WHERE seq_no IN (
    SELECT if(batch_no = 1, min(seq_no), max(seq_no)) FROM trades
    WHERE batch_no > 1 OR t_id IN (SELECT th_t_id FROM trade_history)
    GROUP BY batch_no, t_id
)
