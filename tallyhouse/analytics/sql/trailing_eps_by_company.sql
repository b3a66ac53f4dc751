WITH filings AS (
    SELECT company_id, make_date(fi_year, fi_quarter * 3, 1) AS filed_for, arg_max(basic_eps, line_no) AS eps
    FROM financial_load
    WHERE company_id IS NOT NULL AND fi_year IS NOT NULL AND fi_quarter BETWEEN 1 AND 4 AND basic_eps IS NOT NULL
    GROUP BY ALL
)
SELECT company_id, year(filed_for + to_months(ahead))::INTEGER AS for_year,
       quarter(filed_for + to_months(ahead))::INTEGER AS for_quarter,
       sum(eps)::DECIMAL(12, 2) AS trailing_eps, count(*)::INTEGER AS quarters_filed
FROM (SELECT *, unnest([3, 6, 9, 12]) AS ahead FROM filings) GROUP BY ALL
