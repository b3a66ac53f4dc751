SELECT customer_id, version, attribute, effective_date,
       lag(new_value) OVER (PARTITION BY customer_id, attribute ORDER BY version) AS old_value, new_value
FROM (SELECT * REPLACE (tier::VARCHAR AS tier, dob::VARCHAR AS dob) FROM inc_customer_merge)
UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (
    status, tax_id, last_name, first_name, middle_initial, gender, tier, dob, address_line1, address_line2,
    postal_code, city, state_prov, country, phone1, phone2, phone3, email1, email2))
QUALIFY version > 1 AND old_value IS DISTINCT FROM new_value
