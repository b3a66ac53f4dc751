SELECT line_no, 1 AS batch_no, 'Invalid SPRating' AS message_text,
       'CO_ID = ' || company_id || ', CO_SP_RATE = ' || sp_rating AS message_data
FROM company_versions WHERE NOT is_rated
