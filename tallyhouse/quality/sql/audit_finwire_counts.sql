SELECT file_name, count(*) AS line_count, count(*) FILTER (record_type = 'CMP') AS fw_cmp,
       count(*) FILTER (record_type = 'SEC') AS fw_sec, count(*) FILTER (record_type = 'FIN') AS fw_fin,
       line_count - fw_cmp - fw_sec - fw_fin AS other_lines,
       count(*) FILTER (record_type IN ('CMP', 'SEC', 'FIN') AND posted_at IS NULL) AS bad_time_lines,
       count(*) - count(DISTINCT line) AS repeated_lines
FROM news_lines GROUP BY file_name
