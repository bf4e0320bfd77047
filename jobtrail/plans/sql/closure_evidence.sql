WITH {observations}, {lifecycle},
fetches AS (
    SELECT run_id, slug, status, extracted_at::TIMESTAMPTZ AS started,
           CAST(timezone('UTC', extracted_at::TIMESTAMPTZ) AS DATE) AS d
    FROM run_log WHERE status IN ('ok', 'ok_empty')
),
candidates AS (
    SELECT l.job_id, l.company_slug, l.last_seen, f.run_id, f.status, f.d,
           row_number() OVER (PARTITION BY l.job_id ORDER BY f.started, f.run_id) AS rn
    FROM lifecycle l JOIN fetches f ON f.slug = l.company_slug AND f.d > l.last_seen
    WHERE l.is_closed
)
SELECT job_id, company_slug, last_seen, run_id AS closing_run_id, status AS closing_status,
       d AS closing_date, CAST(date_diff('day', last_seen, d) AS INTEGER) AS days_to_evidence
FROM candidates WHERE rn = 1
