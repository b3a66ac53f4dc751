WITH calendar AS (
    SELECT account_id,
           unnest(generate_series(date_trunc('month', min(balance_date)),
                                  (SELECT last_day(max(balance_date)) FROM daily_cash_flows), INTERVAL 1 DAY))::DATE
                                      AS balance_date
    FROM daily_cash_flows GROUP BY account_id
), days AS (
    SELECT *, sum(coalesce(day_total, 0)) OVER (PARTITION BY account_id ORDER BY balance_date) AS balance
    FROM calendar LEFT JOIN daily_cash_flows USING (account_id, balance_date)
)
SELECT account_id, date_trunc('month', balance_date)::DATE AS month_start,
       arg_min(balance - coalesce(day_total, 0), balance_date)::DECIMAL(25, 2) AS opening_balance,
       coalesce(sum(credits), 0)::DECIMAL(25, 2) AS credits, coalesce(sum(debits), 0)::DECIMAL(25, 2) AS debits,
       arg_max(balance, balance_date)::DECIMAL(25, 2) AS closing_balance,
       ((sign(sum(balance)) * (((abs(sum(balance)) * 200)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(25, 0)
        * 0.01)::DECIMAL(25, 2) AS average_balance,
       (count(*) FILTER (balance < 0))::INTEGER AS overdrawn_days
FROM days GROUP BY account_id, month_start
