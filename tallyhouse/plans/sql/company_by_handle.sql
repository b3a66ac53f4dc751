-- The company version that each id or name in the news stands for on the day it is used.
WITH asked AS (
    SELECT company_ref, posted_at::DATE AS posted_on FROM security_records_parse
    UNION
    SELECT company_ref, posted_at::DATE FROM financial_records_parse
), standing AS (
    SELECT posted_on, company_id, max(version) AS company_version, arg_max(name, version) AS name
    FROM (SELECT DISTINCT posted_on FROM asked) JOIN company_versions ON effective_date <= posted_on
    GROUP BY ALL
)
SELECT company_ref, posted_on, company_id, company_version
FROM asked JOIN standing USING (posted_on)
WHERE company_ref <> ''
  AND if(regexp_full_match(company_ref, '\d+'), try_cast(company_ref AS BIGINT) = company_id, company_ref = name)
QUALIFY row_number() OVER (PARTITION BY company_ref, posted_on ORDER BY company_id) = 1
