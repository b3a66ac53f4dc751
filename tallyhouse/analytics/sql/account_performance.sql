WITH moves AS (
    SELECT t_ca_id AS account_id, t_s_symb AS symbol, t_dts::DATE AS day, hh_after_qty::HUGEINT - hh_before_qty AS moved
    FROM (SELECT DISTINCT * FROM holding_history) JOIN latest_trade_records ON t_id = hh_t_id
), positions AS (
    SELECT account_id, symbol, dm_date, sum(moved) AS shares
    FROM moves JOIN (SELECT DISTINCT dm_date FROM daily_market) ON day < dm_date GROUP BY ALL
), closes AS (
    SELECT symbol, quote_date, (dm_close * 100)::BIGINT AS cents FROM settled_quotes WHERE dm_close > 0
), days AS (
    SELECT account_id, dm_date, sum(abs(shares) * o.cents) AS exposure,
           sum(shares * coalesce(c.cents - o.cents, 0)) AS gain
    FROM positions p ASOF JOIN closes o ON p.symbol = o.symbol AND dm_date > o.quote_date
    LEFT JOIN closes c ON p.symbol = c.symbol AND dm_date = c.quote_date GROUP BY ALL
)
SELECT account_id, date_trunc('month', dm_date)::DATE AS month_start, count(*)::INTEGER AS days_invested,
       (sum(gain)::DECIMAL(30, 0) * 0.01)::DECIMAL(30, 2) AS gain,
       product(1 + gain / exposure ORDER BY dm_date) AS growth
FROM days WHERE exposure > 0 GROUP BY ALL
