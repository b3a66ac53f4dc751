SELECT account_id, balance_date, transactions, day_total,
       (sum(day_total) OVER (PARTITION BY account_id ORDER BY balance_date))::DECIMAL(25, 2) AS balance
FROM daily_cash_flows
