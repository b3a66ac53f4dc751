WITH years AS (
    SELECT DISTINCT year(date_value)::INTEGER AS rating_year FROM dim_date_load
    WHERE year(date_value) <= (SELECT year(batch_date) FROM batch_dates WHERE batch_no = 1)
), moves AS (
    SELECT rating_year, company_id,
           arg_max(coalesce(sp_rating, 'unrated'), version) FILTER (year(effective_date) < rating_year) AS from_rating,
           arg_max(coalesce(sp_rating, 'unrated'), version) AS to_rating
    FROM years JOIN dim_company_load ON year(effective_date) <= rating_year GROUP BY rating_year, company_id
)
SELECT rating_year, from_rating, to_rating, count(*) AS companies,
       count(*) / sum(count(*)) OVER (PARTITION BY rating_year, from_rating) AS share
FROM moves WHERE from_rating IS NOT NULL GROUP BY rating_year, from_rating, to_rating
