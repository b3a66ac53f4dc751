WITH owned AS (
    SELECT customer_id, account_id, status AS account_status,
           (SELECT arg_max(balance, balance_date) FROM continuous_cash_balances b WHERE b.account_id = a.account_id)
               AS balance,
           (SELECT sum(market_value) FROM portfolio_valuation p WHERE p.account_id = a.account_id) AS market_value
    FROM inc_account_merge a WHERE is_current
)
SELECT c.customer_id, status, tier, count(account_id) AS accounts,
       count(*) FILTER (account_status = 'ACTIVE') AS active_accounts,
       coalesce(sum(balance), 0)::DECIMAL(30, 2) AS cash,
       coalesce(sum(market_value), 0)::DECIMAL(30, 2) AS holdings_value,
       (cash + holdings_value)::DECIMAL(30, 2) AS total_wealth,
       (SELECT count(DISTINCT symbol) FROM inc_watches w
           WHERE w.customer_id = c.customer_id AND removed_date_key IS NULL)
           AS open_watches
FROM inc_customer_merge c LEFT JOIN owned USING (customer_id) WHERE is_current GROUP BY c.customer_id, status, tier
