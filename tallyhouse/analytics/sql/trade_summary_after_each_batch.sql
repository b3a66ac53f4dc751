-- The trading summary, rebuilt from all trades after each batch as_of.
WITH accounts AS (
    SELECT b.batch_no AS as_of, account_id, customer_id, broker_id
    FROM inc_account_merge a JOIN batch_dates b ON a.batch_no <= b.batch_no
    QUALIFY version = max(version) OVER (PARTITION BY b.batch_no, account_id)
), customers AS (
    SELECT b.batch_no AS as_of, customer_id, tier
    FROM inc_customer_merge c JOIN batch_dates b ON c.batch_no <= b.batch_no
    QUALIFY version = max(version) OVER (PARTITION BY b.batch_no, customer_id)
)
SELECT t.as_of, calendar_month_id AS month_id, t.status, a.broker_id, c.tier,
       count(*) AS trade_count, count(DISTINCT t.account_id) AS account_count,
       coalesce(sum(trade_price::DECIMAL(28, 2) * quantity), 0)::DECIMAL(28, 2) AS turnover,
       coalesce(sum(commission), 0)::DECIMAL(28, 2) AS commission
FROM trades_after_each_batch t LEFT JOIN dim_date_load ON sk_date_id = create_date_key
LEFT JOIN accounts a ON a.as_of = t.as_of AND a.account_id = t.account_id
LEFT JOIN customers c ON c.as_of = t.as_of AND c.customer_id = a.customer_id
GROUP BY ALL
