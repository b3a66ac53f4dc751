SELECT line_no, file_name, list_transform(string_split(line, '|'), lambda field: nullif(field, '')) AS f
FROM static_lines
