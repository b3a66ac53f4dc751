SELECT q.symbol, q.quote_date, count(*)::INTEGER AS window_quotes, max(w.dm_high) AS high_52w,
       first(w.quote_date ORDER BY w.dm_high DESC, w.quote_date) FILTER (w.dm_high IS NOT NULL) AS high_date,
       min(w.dm_low) AS low_52w,
       first(w.quote_date ORDER BY w.dm_low, w.quote_date) FILTER (w.dm_low IS NOT NULL) AS low_date
FROM settled_quotes q
JOIN settled_quotes w ON w.symbol = q.symbol AND w.quote_date BETWEEN q.quote_date - 364 AND q.quote_date
GROUP BY q.symbol, q.quote_date
