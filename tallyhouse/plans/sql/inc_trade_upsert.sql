SELECT * EXCLUDE (as_of) FROM trades_after_each_batch WHERE as_of = (SELECT max(batch_no) FROM batch_dates)
