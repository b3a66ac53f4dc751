SELECT * EXCLUDE (eps) FROM market_history WHERE batch_no = 1
