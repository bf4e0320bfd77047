WITH as_of AS (
    SELECT min(dt) + CAST(floor(date_diff('day', min(dt), max(dt)) / 2) AS INTEGER) AS a FROM board_snapshots
),
snaps AS (SELECT * FROM board_snapshots WHERE dt <= (SELECT a FROM as_of)),
jobs AS (SELECT s.run_id, s.company, s.extracted_at, s.dt, unnest(s.data.jobs) AS j FROM snaps AS s),
obs AS (
    SELECT run_id, company AS company_slug, dt, extracted_at::TIMESTAMPTZ AS extracted_at, j.id AS job_id FROM jobs
),
spans AS (
    SELECT job_id, min(dt) AS first_seen, max(dt) AS last_seen,
           arg_max(company_slug, (dt, extracted_at, run_id)) AS company_slug
    FROM obs GROUP BY job_id
),
log AS (
    SELECT slug, status, CAST(timezone('UTC', extracted_at::TIMESTAMPTZ) AS DATE) AS d FROM run_log
)
SELECT job_id, first_seen, last_seen,
       EXISTS (SELECT 1 FROM log WHERE log.slug = spans.company_slug AND status IN ('ok', 'ok_empty')
               AND d > spans.last_seen AND d <= (SELECT a FROM as_of)) AS is_closed
FROM spans
