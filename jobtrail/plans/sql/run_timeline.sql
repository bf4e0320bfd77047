WITH l AS (
    SELECT run_id, min(extracted_at::TIMESTAMPTZ) AS log_started_at,
           max(logged_at::TIMESTAMPTZ) AS last_logged_at
    FROM run_log GROUP BY run_id
),
m AS (
    SELECT run_id, extracted_at::TIMESTAMPTZ AS manifest_started_at,
           completed_at::TIMESTAMPTZ AS completed_at
    FROM run_manifests
),
r AS (
    SELECT coalesce(l.run_id, m.run_id) AS run_id,
           coalesce(m.manifest_started_at, l.log_started_at) AS started_at,
           l.last_logged_at, m.completed_at
    FROM l FULL OUTER JOIN m ON l.run_id = m.run_id
)
SELECT run_id, started_at,
       CAST(timezone('UTC', started_at) AS DATE) AS run_date,
       last_logged_at, completed_at,
       (epoch_us(coalesce(completed_at, last_logged_at)) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       count(*) OVER (PARTITION BY CAST(timezone('UTC', started_at) AS DATE)) AS runs_that_day
FROM r
