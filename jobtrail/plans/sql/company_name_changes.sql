WITH {observations},
pairs AS (
    SELECT company_slug, company_name, min(dt) AS first_dt, max(dt) AS last_dt,
           count(DISTINCT job_id) AS postings
    FROM obs WHERE company_name IS NOT NULL GROUP BY ALL
)
SELECT * FROM pairs
WHERE company_slug IN (SELECT company_slug FROM pairs GROUP BY company_slug HAVING count(*) >= 2)
