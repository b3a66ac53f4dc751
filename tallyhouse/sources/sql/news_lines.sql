SELECT *,
       substr(line, 16, 3) AS record_type,
       CASE WHEN regexp_matches(line, '^\d{8}-\d{6}')
           THEN try_strptime(left(line, 15), '%Y%m%d-%H%M%S') END AS posted_at
FROM finwire_lines
