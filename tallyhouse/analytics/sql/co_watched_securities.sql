WITH watchers AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS audience
    FROM (SELECT DISTINCT w_c_id, w_s_symb AS symbol FROM watch_history WHERE w_action = 'ACTV')
), pairs AS (
    SELECT a.symbol, b.symbol AS other_symbol, count(*) AS shared_watchers,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM watchers a JOIN watchers b ON a.w_c_id = b.w_c_id AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol, a.audience, b.audience HAVING count(*) >= 2
)
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY similarity DESC, other_symbol))::INTEGER AS position,
       other_symbol, shared_watchers, similarity
FROM pairs QUALIFY position <= 5
