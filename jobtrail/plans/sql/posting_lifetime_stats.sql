WITH {observations}, {lifecycle}, {mart_core}
SELECT company_slug, count(*) AS postings, count(*) FILTER (WHERE is_closed) AS closed,
       avg(days_observed) FILTER (WHERE is_closed) AS mean_days_closed,
       CAST(quantile_cont(days_observed, 0.5) FILTER (WHERE is_closed) AS DOUBLE) AS median_days_closed
FROM mart_core GROUP BY company_slug
