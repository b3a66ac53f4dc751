SELECT (grouping(fiscal_year) + grouping(sector_id) + grouping(industry_code))::INTEGER AS level,
       fiscal_year, sector_id, industry_code, count(*) AS trade_count, count(DISTINCT account_id) AS account_count,
       sum(trade_price::DECIMAL(20, 2) * quantity)::DECIMAL(28, 2) AS turnover,
       sum(coalesce(fee, 0) + coalesce(commission, 0))::DECIMAL(28, 2) AS charges
FROM (
    SELECT t.*, fiscal_year_id AS fiscal_year, if(code IS NULL, 'unknown', i.sector_id) AS sector_id,
           coalesce(code, 'unknown') AS industry_code
    FROM completed_trades t
    LEFT JOIN company_versions c ON c.company_id = t.company_id AND c.version = company_version
    LEFT JOIN code_tables_load i ON code_table = 'industry' AND code = c.industry_code
    WHERE trade_price IS NOT NULL
)
GROUP BY ROLLUP (fiscal_year, sector_id, industry_code)
