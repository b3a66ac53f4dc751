SELECT DISTINCT p.* EXCLUDE (gender), n.gender, n.match_key, n.marketing_nameplate
FROM prospects p JOIN prospect_nameplates n USING (agency_id, batch_no)
