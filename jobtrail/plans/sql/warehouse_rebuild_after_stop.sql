WITH {observations}, {lifecycle}, {mart_core}
SELECT job_id, company_slug, first_seen, last_seen, is_closed, days_observed, title, absolute_url
FROM mart_core
