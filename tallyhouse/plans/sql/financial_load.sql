SELECT line_no, company_id, company_version, fi_year, fi_quarter, quarter_start, revenue, earnings, basic_eps,
       diluted_eps, margin, inventory, assets, liabilities, basic_shares, diluted_shares
FROM financial_records_parse r
LEFT JOIN company_by_handle c ON c.company_ref = r.company_ref AND posted_on = posted_at::DATE
WHERE posted_at IS NOT NULL
