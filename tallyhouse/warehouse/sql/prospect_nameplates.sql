SELECT DISTINCT agency_id, batch_no,
       upper(concat(last_name, first_name, address_line1, address_line2, postal_code)) AS match_key,
       CASE WHEN upper(gender) IN ('F', 'M') THEN upper(gender) WHEN gender <> '' THEN 'U' END AS gender,
       concat_ws('+',
           CASE WHEN net_worth > 1000000 OR income > 200000 THEN 'HighValue' END,
           CASE WHEN number_children > 3 OR number_credit_cards > 5 THEN 'Expenses' END,
           CASE WHEN age > 45 THEN 'Boomer' END,
           CASE WHEN income < 50000 AND income <> 0 OR credit_rating < 600 AND credit_rating <> 0
                  OR net_worth < 100000 AND net_worth <> 0 THEN 'MoneyAlert' END,
           CASE WHEN number_cars > 3 OR number_credit_cards > 7 THEN 'Spender' END,
           CASE WHEN age < 25 AND age <> 0 AND net_worth > 1000000 THEN 'Inherited' END) AS marketing_nameplate
FROM prospects
