SELECT line_no, file_name, f[1] AS data_set, try_cast(f[2] AS INTEGER) AS batch_no,
       try_cast(f[3] AS DATE) AS audit_date,
       f[4] AS attribute, try_cast(f[5] AS BIGINT) AS int_value, try_cast(f[6] AS DECIMAL(15, 5)) AS decimal_value
FROM (
    SELECT line_no, file_name, list_transform(string_split(line, ','), lambda field: nullif(trim(field, ' '), '')) AS f
    FROM static_lines WHERE ends_with(file_name, '_audit.csv')
)
WHERE len(f) = 6 AND f[1] IS DISTINCT FROM 'DataSet'
