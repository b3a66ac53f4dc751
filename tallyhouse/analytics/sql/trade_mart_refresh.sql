WITH changes AS (
    SELECT * FROM trade_summary_after_each_batch
    EXCEPT SELECT * REPLACE (as_of + 1 AS as_of) FROM trade_summary_after_each_batch
)
SELECT * EXCLUDE (as_of), (
    SELECT max(c.as_of)::INTEGER FROM changes c
    WHERE (c.month_id, c.status, c.broker_id, c.tier) IS NOT DISTINCT FROM (s.month_id, s.status, s.broker_id, s.tier)
) AS changed_batch_no
FROM trade_summary_after_each_batch s WHERE as_of = (SELECT max(batch_no) FROM batch_dates)
