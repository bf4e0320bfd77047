WITH {observations},
per_slug AS (SELECT job_id, company_slug, min(dt) AS first_dt, max(dt) AS last_dt FROM obs GROUP BY ALL),
counted AS (SELECT *, count(*) OVER (PARTITION BY job_id) AS slugs FROM per_slug)
SELECT job_id, company_slug, first_dt, last_dt, slugs FROM counted WHERE slugs >= 2
