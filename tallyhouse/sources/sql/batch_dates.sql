SELECT batch_no, CAST(line AS DATE) AS batch_date FROM static_lines WHERE file_name = 'BatchDate.txt'
