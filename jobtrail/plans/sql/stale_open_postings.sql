WITH {observations}, {lifecycle},
log AS (SELECT slug, status, CAST(timezone('UTC', extracted_at::TIMESTAMPTZ) AS DATE) AS d FROM run_log)
SELECT l.job_id, l.company_slug, l.last_seen,
       (SELECT count(*) FROM log WHERE log.slug = l.company_slug AND status = 'failed' AND d > l.last_seen) AS failed_after,
       (SELECT max(d) FROM log WHERE log.slug = l.company_slug AND status IN ('ok', 'ok_empty')) AS last_success_date
FROM lifecycle l
WHERE NOT l.is_closed AND l.last_seen < (SELECT max(dt) FROM obs)
