SELECT batch_no, source_no, 'Invalid customer tier' AS message_text,
       'C_ID = ' || c_id || ', C_TIER = ' || tier AS message_data
FROM customer_submissions WHERE tier NOT IN ('', '1', '2', '3')
UNION ALL
SELECT batch_no, source_no, 'DOB out of range', 'C_ID = ' || c_id || ', C_DOB = ' || dob
FROM customer_submissions WHERE too_early OR too_late
