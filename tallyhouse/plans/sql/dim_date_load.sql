SELECT try_cast(f[1] AS BIGINT) AS sk_date_id, try_cast(f[2] AS DATE) AS date_value, f[3] AS date_desc,
       try_cast(f[4] AS INTEGER) AS calendar_year_id, f[5] AS calendar_year_desc,
       try_cast(f[6] AS INTEGER) AS calendar_qtr_id, f[7] AS calendar_qtr_desc,
       try_cast(f[8] AS INTEGER) AS calendar_month_id, f[9] AS calendar_month_desc,
       try_cast(f[10] AS INTEGER) AS calendar_week_id, f[11] AS calendar_week_desc,
       try_cast(f[12] AS INTEGER) AS day_of_week_num, f[13] AS day_of_week_desc,
       try_cast(f[14] AS INTEGER) AS fiscal_year_id, f[15] AS fiscal_year_desc,
       try_cast(f[16] AS INTEGER) AS fiscal_qtr_id, f[17] AS fiscal_qtr_desc,
       CASE WHEN lower(f[18]) IN ('true', '1') THEN true WHEN lower(f[18]) IN ('false', '0')
           THEN false END AS holiday_flag
FROM pipe_fields
WHERE file_name = 'Date.txt' AND len(f) = 18 AND sk_date_id IS NOT NULL AND date_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date_value ORDER BY line_no) = 1
