WITH {observations}, {lifecycle}, {mart_core},
lags AS (
    SELECT company_slug,
           CAST(date_diff('day', CAST(timezone('UTC', first_published) AS DATE), first_seen) AS INTEGER) AS lag
    FROM mart_core
    WHERE first_published IS NOT NULL
      AND CAST(timezone('UTC', first_published) AS DATE) >= (SELECT min(dt) FROM obs)
)
SELECT company_slug, count(*) AS postings, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS mean_lag
FROM lags GROUP BY company_slug
