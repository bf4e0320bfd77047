WITH {observations}
SELECT run_id, company_slug, dt, extracted_at, company_name, absolute_url, employment,
       language, job_id, title, location, updated_at, first_published, content_hash
FROM obs
