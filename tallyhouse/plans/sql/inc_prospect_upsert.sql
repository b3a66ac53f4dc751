SELECT p.* EXCLUDE (match_key), sk_date_id AS record_date_key, sk_date_id AS update_date_key,
       EXISTS (SELECT 1 FROM inc_customer_merge c
               WHERE status = 'ACTIVE' AND c.batch_no <= p.batch_no
                 AND upper(concat(c.last_name, c.first_name, c.address_line1, c.address_line2,
                     c.postal_code)) = match_key
       ) AS is_customer
FROM tagged_prospects p
LEFT JOIN prospect_change_classes USING (batch_no, agency_id)
LEFT JOIN batch_dates USING (batch_no)
LEFT JOIN dim_date_load ON date_value = batch_date
WHERE change_class IS DISTINCT FROM 'unchanged'
QUALIFY row_number() OVER (PARTITION BY agency_id ORDER BY batch_no DESC) = 1
