SELECT ct_ca_id AS account_id, ct_dts::DATE AS balance_date, count(*) AS transactions,
       coalesce(sum(ct_amt) FILTER (ct_amt > 0), 0)::DECIMAL(25, 2) AS credits,
       coalesce(sum(-ct_amt) FILTER (ct_amt < 0), 0)::DECIMAL(25, 2) AS debits,
       coalesce(sum(ct_amt), 0)::DECIMAL(25, 2) AS day_total
FROM (SELECT DISTINCT ON (seq_no) * FROM cash_transactions) GROUP BY ALL
