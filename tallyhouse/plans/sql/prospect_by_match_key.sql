SELECT batch_no, match_key, agency_id, credit_rating, net_worth, nullif(marketing_nameplate, '') AS marketing_nameplate
FROM tagged_prospects
QUALIFY row_number() OVER (PARTITION BY batch_no, match_key ORDER BY agency_id) = 1
