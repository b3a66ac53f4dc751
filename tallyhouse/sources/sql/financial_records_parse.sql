SELECT line_no, file_name, posted_at,
       try_cast(substr(line, 19, 4) AS INTEGER) AS fi_year,
       try_cast(substr(line, 23, 1) AS INTEGER) AS fi_quarter,
       try_strptime(regexp_extract(substr(line, 24, 8), '\d{8}'), '%Y%m%d')::DATE AS quarter_start,
       try_strptime(regexp_extract(substr(line, 32, 8), '\d{8}'), '%Y%m%d')::DATE AS posting_date,
       try_cast(substr(line, 40, 17) AS DECIMAL(15, 2)) AS revenue,
       try_cast(substr(line, 57, 17) AS DECIMAL(15, 2)) AS earnings,
       try_cast(substr(line, 74, 12) AS DECIMAL(10, 2)) AS basic_eps,
       try_cast(substr(line, 86, 12) AS DECIMAL(10, 2)) AS diluted_eps,
       try_cast(substr(line, 98, 12) AS DECIMAL(10, 2)) AS margin,
       try_cast(substr(line, 110, 17) AS DECIMAL(15, 2)) AS inventory,
       try_cast(substr(line, 127, 17) AS DECIMAL(15, 2)) AS assets,
       try_cast(substr(line, 144, 17) AS DECIMAL(15, 2)) AS liabilities,
       try_cast(regexp_extract(substr(line, 161, 13), '^ *[-+]?\d+ *$') AS BIGINT) AS basic_shares,
       try_cast(regexp_extract(substr(line, 174, 13), '^ *[-+]?\d+ *$') AS BIGINT) AS diluted_shares,
       trim(substr(line, 187, 60), ' ') AS company_ref
FROM news_lines
WHERE record_type = 'FIN'
