SELECT line_no, file_name, posted_at,
       trim(substr(line, 19, 15), ' ') AS symbol,
       trim(substr(line, 34, 6), ' ') AS issue,
       trim(substr(line, 40, 4), ' ') AS status_code,
       trim(substr(line, 44, 70), ' ') AS name,
       trim(substr(line, 114, 6), ' ') AS exchange_id,
       try_cast(regexp_extract(substr(line, 120, 13), '^ *[-+]?\d+ *$') AS BIGINT) AS shares_outstanding,
       try_strptime(regexp_extract(substr(line, 133, 8), '\d{8}'), '%Y%m%d')::DATE AS first_trade,
       try_strptime(regexp_extract(substr(line, 141, 8), '\d{8}'), '%Y%m%d')::DATE AS first_trade_on_exchange,
       try_cast(substr(line, 149, 12) AS DECIMAL(10, 2)) AS dividend,
       trim(substr(line, 161, 60), ' ') AS company_ref,
       regexp_full_match(company_ref, '\d+') AS ref_is_id
FROM news_lines
WHERE record_type = 'SEC'
