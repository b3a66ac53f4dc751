SELECT seq_no, batch_no, hh_h_t_id AS lot_id, hh_t_id AS trade_id, lag(seq_no) OVER lot AS previous_seq_no,
       lag(hh_after_qty, 1, 0) OVER lot AS expected_before, hh_before_qty AS stated_before
FROM (SELECT DISTINCT ON (seq_no) * FROM holding_history)
WINDOW lot AS (PARTITION BY hh_h_t_id ORDER BY batch_no, seq_no)
QUALIFY stated_before <> expected_before
