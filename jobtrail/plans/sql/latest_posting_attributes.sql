WITH {observations},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id, company_slug
                                 ORDER BY dt DESC, extracted_at DESC, run_id DESC) AS rn
    FROM obs
)
SELECT job_id, company_slug, dt, company_name, absolute_url, employment, language, title,
       location, content_hash, first_published
FROM ranked WHERE rn = 1
