WITH {observations}, {lifecycle}
SELECT job_id, any_value(l.company_slug) AS company_slug, any_value(first_seen) AS first_seen, any_value(last_seen) AS last_seen,
       count(DISTINCT dt) AS observed_dates, any_value(is_closed) AS is_closed
FROM lifecycle l JOIN obs USING (job_id) GROUP BY job_id
