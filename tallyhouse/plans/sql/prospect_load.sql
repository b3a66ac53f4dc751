SELECT p.* EXCLUDE (match_key), sk_date_id AS record_date_key, sk_date_id AS update_date_key,
       match_key IN (SELECT upper(concat(c.last_name, c.first_name, c.address_line1, c.address_line2, c.postal_code))
                     FROM dim_customer_load c WHERE status = 'ACTIVE') AS is_customer
FROM tagged_prospects p
LEFT JOIN batch_dates USING (batch_no)
LEFT JOIN dim_date_load ON date_value = batch_date
WHERE batch_no = 1
