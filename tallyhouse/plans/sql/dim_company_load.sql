SELECT company_id, version, s.name AS status, c.name, i.name AS industry,
       CASE WHEN is_rated THEN c.sp_rating END AS sp_rating,
       CASE WHEN is_rated THEN NOT regexp_matches(c.sp_rating, '^(A|BBB)') END AS is_low_grade,
       ceo, address_line1, address_line2, postal_code, city, state_prov, country, description, founding_date,
       is_current, 1 AS batch_no, effective_date, end_date
FROM company_versions c
LEFT JOIN code_tables_load s ON s.code_table = 'status_type' AND s.code = status_code
LEFT JOIN code_tables_load i ON i.code_table = 'industry' AND i.code = industry_code
