WITH days AS (
    SELECT ct_ca_id AS account_id, ct_dts::DATE AS balance_date, sum(coalesce(ct_amt, 0)) AS total
    FROM cash_transactions WHERE batch_no = 1 GROUP BY ALL
), versioned AS (
    SELECT *, (SELECT max(version) FROM dim_account_load a
               WHERE a.account_id = days.account_id AND effective_date <= balance_date) AS account_version
    FROM days
)
SELECT d.account_id, balance_date, 1 AS batch_no, sk_date_id AS date_key, account_version, customer_id,
       customer_version,
       try_cast(total AS DECIMAL(15, 2)) AS day_total,
       try_cast(if(account_version IS NULL, total,
                   sum(total) OVER (PARTITION BY d.account_id, account_version ORDER BY balance_date))
                       AS DECIMAL(15, 2)) AS cash
FROM versioned d
LEFT JOIN dim_account_load a ON a.account_id = d.account_id AND a.version = account_version
LEFT JOIN dim_date_load ON date_value = balance_date
