SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY batch_no DESC, seq_no DESC) = 1
