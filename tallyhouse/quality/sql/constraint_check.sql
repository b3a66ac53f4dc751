WITH cells AS (
    SELECT 'dim_customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer_load)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_account', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_account_load)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_trade', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_trade_load)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'prospect', * FROM (SELECT COLUMNS(*)::VARCHAR FROM prospect_load)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), rules(table_name, column_name, rule, allowed) AS (
    SELECT 'dim_customer', unnest(['tax_id', 'status', 'last_name', 'first_name', 'dob', 'address_line1', 'postal_code',
                                   'city', 'state_prov']), 'not_null', NULL
    UNION ALL SELECT 'dim_account', unnest(['broker_id', 'customer_version', 'status', 'tax_status']), 'not_null', NULL
    UNION ALL SELECT 'dim_trade', unnest(['create_date_key', 'status', 'trade_type', 'cash_flag', 'security_version',
        'company_version', 'account_version', 'customer_version', 'bid_price', 'executed_by']), 'not_null', NULL
    UNION ALL SELECT 'prospect', unnest(['last_name', 'first_name', 'city', 'state']), 'not_null', NULL
    UNION ALL VALUES
        ('dim_customer', 'last_name', 'length', '.{0,30}'), ('dim_customer', 'first_name', 'length', '.{0,30}'),
        ('dim_customer', 'address_line1', 'length', '.{0,80}'), ('dim_customer', 'email1', 'length', '.{0,50}'),
        ('dim_account', 'account_desc', 'length', '.{0,50}'), ('dim_trade', 'executed_by', 'length', '.{0,64}'),
        ('prospect', 'last_name', 'length', '.{0,30}'), ('prospect', 'employer', 'length', '.{0,30}'),
        ('dim_account', 'tax_status', 'domain', '[012]'), ('dim_trade', 'bid_price', 'domain', '-?\d{1,4}\.\d\d'),
        ('prospect', 'gender', 'domain', '[FMU]'), ('prospect', 'marital_status', 'domain', '[SMDWU]'),
        ('prospect', 'own_or_rent_flag', 'domain', '[ORU]')
)
SELECT table_name, column_name, rule, count(*) AS checked_rows,
       count(*) FILTER (if(rule = 'not_null', cell IS NULL, NOT regexp_full_match(cell, allowed, 's'))) AS violations
FROM rules JOIN cells USING (table_name, column_name) GROUP BY ALL
