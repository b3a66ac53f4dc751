WITH records(feed, batch_no, happened) AS (
    SELECT 'trades', batch_no, t_dts::DATE FROM trades
    UNION ALL SELECT 'cash_transactions', batch_no, ct_dts::DATE FROM cash_transactions
    UNION ALL SELECT 'daily_market', batch_no, dm_date FROM daily_market
    UNION ALL SELECT 'watch_history', batch_no, w_dts::DATE FROM watch_history
), timed AS (
    SELECT *, batch_date - (SELECT min(due.batch_date) FROM batch_dates due WHERE due.batch_date >= happened) AS late
    FROM records JOIN batch_dates USING (batch_no)
)
SELECT feed, batch_no, count(*) AS row_count, count(*) FILTER (late > 0) AS late_rows,
       count(*) FILTER (happened > batch_date) AS future_rows, min(happened) FILTER (late > 0) AS oldest_late_date,
       coalesce(max(late) FILTER (late > 0), 0)::INTEGER AS most_days_late
FROM timed GROUP BY ALL
