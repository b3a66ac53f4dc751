WITH moves AS (
    SELECT symbol, quote_date, dm_close - lag(dm_close) OVER (PARTITION BY symbol ORDER BY quote_date) AS change
    FROM settled_quotes WHERE dm_close > 0
)
SELECT quote_date, count(*) AS symbols, count(*) FILTER (change > 0) AS advancing,
       count(*) FILTER (change < 0) AS declining,
       count(*) FILTER (change = 0) AS unchanged,
       count(*) FILTER (high_date = quote_date AND window_quotes > 1) AS new_highs,
       count(*) FILTER (low_date = quote_date AND window_quotes > 1) AS new_lows,
       (sum(advancing - declining) OVER (ORDER BY quote_date))::BIGINT AS advance_decline_line
FROM restated_52_week_extremes LEFT JOIN moves USING (symbol, quote_date) GROUP BY quote_date
