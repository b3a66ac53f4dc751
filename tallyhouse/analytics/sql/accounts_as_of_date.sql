SELECT account_id, a.version AS account_version, a.status AS account_status, broker_id, tax_status, a.customer_id,
       c.version AS customer_version, c.status AS customer_status, tier, state_prov
FROM dim_account_load a
LEFT JOIN dim_customer_load c ON c.customer_id = a.customer_id AND c.effective_date <= DATE '2021-06-30'
WHERE a.effective_date <= DATE '2021-06-30'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY a.version DESC, c.version DESC) = 1
