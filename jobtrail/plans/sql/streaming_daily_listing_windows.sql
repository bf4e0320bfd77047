WITH {observations}
SELECT company_slug AS company, dt AS window_start, count(*) AS observations,
       count(DISTINCT job_id) AS postings
FROM obs GROUP BY company_slug, dt
