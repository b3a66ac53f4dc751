SELECT line_no, file_name, posted_at,
       trim(substr(line, 19, 60), ' ') AS name,
       try_cast(regexp_extract(substr(line, 79, 10), '^ *(\d+) *$', 1) AS BIGINT) AS company_id,
       trim(substr(line, 89, 4), ' ') AS status_code,
       trim(substr(line, 93, 2), ' ') AS industry_code,
       trim(substr(line, 95, 4), ' ') AS sp_rating,
       try_strptime(regexp_extract(substr(line, 99, 8), '\d{8}'), '%Y%m%d')::DATE AS founding_date,
       trim(substr(line, 107, 80), ' ') AS address_line1,
       trim(substr(line, 187, 80), ' ') AS address_line2,
       trim(substr(line, 267, 12), ' ') AS postal_code,
       trim(substr(line, 279, 25), ' ') AS city,
       trim(substr(line, 304, 20), ' ') AS state_prov,
       trim(substr(line, 324, 24), ' ') AS country,
       trim(substr(line, 348, 46), ' ') AS ceo,
       trim(substr(line, 394, 150), ' ') AS description
FROM news_lines
WHERE record_type = 'CMP'
