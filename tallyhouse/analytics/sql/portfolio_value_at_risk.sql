WITH moves AS (
    SELECT dm_s_symb AS symbol, dm_date AS day,
           dm_close::DOUBLE / lag(dm_close) OVER (PARTITION BY dm_s_symb ORDER BY dm_date)::DOUBLE - 1 AS change
    FROM (FROM daily_market QUALIFY row_number() OVER (PARTITION BY dm_s_symb, dm_date ORDER BY batch_no DESC, seq_no DESC) = 1)
    WHERE dm_close > 0 QUALIFY change IS NOT NULL
), held AS (
    SELECT * FROM portfolio_valuation WHERE market_value IS NOT NULL
), worst AS (
    SELECT account_id, 0 - sum(market_value::DOUBLE * coalesce(change, 0)) AS loss
    FROM held CROSS JOIN (SELECT DISTINCT day FROM moves) LEFT JOIN moves USING (symbol, day)
    GROUP BY account_id, day
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC) <= ceil(count(*) OVER (PARTITION BY account_id) / 100)
)
SELECT account_id, gross_exposure, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM (SELECT account_id, sum(abs(market_value))::DECIMAL(30, 2) AS gross_exposure FROM held GROUP BY ALL)
LEFT JOIN worst USING (account_id)
GROUP BY ALL
