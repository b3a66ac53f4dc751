WITH steps AS (
    SELECT t_id, lag(t_st_id, 1, 'START') OVER trade AS from_status, t_st_id AS to_status,
           date_diff('second', lag(t_dts) OVER trade, t_dts) AS seconds
    FROM (
        SELECT t_id, t_st_id, t_dts, batch_no, seq_no FROM trades WHERE batch_no > 1
        UNION ALL SELECT th_t_id, th_st_id, th_dts, 1, line_no FROM trade_history
    ) WINDOW trade AS (PARTITION BY t_id ORDER BY batch_no, seq_no)
)
SELECT from_status, to_status, count(*) AS step_count, count(DISTINCT t_id) AS trade_count,
       count(*) FILTER (seconds < 0) AS backward_steps, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM steps GROUP BY ALL
