-- Every stored quote of every batch, with the trailing earnings behind its ratio.
WITH quotes AS (
    SELECT DISTINCT seq_no, batch_no, dm_s_symb AS symbol, dm_date AS quote_date FROM daily_market
), extremes AS (
    SELECT q.seq_no, max(dm_high) AS high_52w, min(dm_low) AS low_52w,
           first(dm_date ORDER BY dm_high DESC, dm_date) FILTER (dm_high IS NOT NULL) AS high_date,
           first(dm_date ORDER BY dm_low, dm_date) FILTER (dm_low IS NOT NULL) AS low_date
    FROM quotes q
    JOIN daily_market m ON dm_s_symb = symbol AND m.batch_no <= q.batch_no AND dm_date BETWEEN quote_date - 364
        AND quote_date
    GROUP BY q.seq_no
), linked AS (
    SELECT q.seq_no, quote_date, s.version AS security_version, company_id, company_version, dividend
    FROM quotes q JOIN dim_security_load s USING (symbol)
    WHERE q.batch_no > 1 OR effective_date <= quote_date
    QUALIFY row_number() OVER (PARTITION BY q.seq_no ORDER BY s.version DESC) = 1
), earnings AS (
    SELECT seq_no, sum(basic_eps) AS eps
    FROM linked JOIN financial_load USING (company_id, company_version)
    WHERE fi_quarter BETWEEN 1 AND 4
        AND year(quote_date) * 4 + quarter(quote_date) - fi_year * 4 - fi_quarter BETWEEN 1 AND 4
    GROUP BY seq_no
), cents AS (
    SELECT *, (dm_close * 100)::HUGEINT AS c, (eps * 100)::HUGEINT AS e, (dividend * 10000)::HUGEINT AS d
    FROM daily_market JOIN extremes USING (seq_no) LEFT JOIN linked USING (seq_no) LEFT JOIN earnings USING (seq_no)
)
SELECT seq_no, dm_s_symb AS symbol, dm_date AS quote_date, today.sk_date_id AS date_key,
       security_version, company_id, company_version,
       try_cast((sign(c * e) * ((200 * abs(c) + abs(e)) // nullif(2 * abs(e), 0)))::BIGINT * 0.01 AS DECIMAL(10, 2))
           AS pe_ratio,
       try_cast((sign(d * c) * ((200 * abs(d) + abs(c)) // nullif(2 * abs(c), 0)))::BIGINT * 0.01 AS DECIMAL(5, 2))
           AS dividend_yield,
       high_52w, high.sk_date_id AS high_52w_date_key, low_52w, low.sk_date_id AS low_52w_date_key,
       dm_close AS close_price, dm_high AS day_high, dm_low AS day_low, dm_vol AS volume, batch_no, eps
FROM cents
LEFT JOIN dim_date_load today ON today.date_value = dm_date
LEFT JOIN dim_date_load high ON high.date_value = high_date
LEFT JOIN dim_date_load low ON low.date_value = low_date
