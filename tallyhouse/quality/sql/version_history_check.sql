WITH histories(dimension, member, version, effective_date, end_date) AS (
    SELECT 'customer', customer_id::VARCHAR, version, effective_date, end_date FROM inc_customer_merge
    UNION ALL SELECT 'account', account_id::VARCHAR, version, effective_date, end_date FROM inc_account_merge
    UNION ALL SELECT 'company', company_id::VARCHAR, version, effective_date, end_date FROM dim_company_load
    UNION ALL SELECT 'security', symbol, version, effective_date, end_date FROM dim_security_load
), judged AS (
    SELECT *, EXISTS (SELECT 1 FROM histories later
                      WHERE later.dimension = h.dimension AND later.member = h.member
                        AND later.version > h.version AND later.effective_date <= h.effective_date) AS hidden
    FROM histories h
)
SELECT dimension, member, count(*) AS versions, count(*) FILTER (end_date = effective_date) AS zero_length,
       count(*) FILTER (end_date < effective_date) AS reversed, count(*) FILTER (hidden) AS never_in_force
FROM judged GROUP BY ALL HAVING never_in_force > 0
