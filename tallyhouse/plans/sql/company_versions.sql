SELECT *, row_number() OVER history::INTEGER AS version, posted_at::DATE AS effective_date,
       lead(posted_at::DATE, 1, DATE '9999-12-31') OVER history AS end_date,
       lead(line_no) OVER history IS NULL AS is_current,
       regexp_full_match(sp_rating, 'AAA|CC|C|D|(AA|A|BBB|BB|B|CCC)[+-]?') AS is_rated
FROM company_records_parse
WHERE posted_at IS NOT NULL AND company_id IS NOT NULL
WINDOW history AS (PARTITION BY company_id ORDER BY file_name, line_no)
