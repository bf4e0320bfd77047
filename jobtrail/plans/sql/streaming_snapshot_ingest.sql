WITH {observations}
SELECT run_id, company_slug, dt, job_id, title, location, content_hash, extracted_at FROM obs
