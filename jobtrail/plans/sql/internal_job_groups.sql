WITH jobs AS (SELECT s.company, s.dt, unnest(s.data.jobs) AS j FROM board_snapshots AS s),
g AS (
    SELECT j.internal_job_id AS internal_job_id, list_sort(list_distinct(list(j.id))) AS posting_ids,
           count(DISTINCT company) AS boards, min(dt) AS first_dt, max(dt) AS last_dt
    FROM jobs WHERE j.internal_job_id IS NOT NULL GROUP BY j.internal_job_id
)
SELECT * FROM g WHERE len(posting_ids) >= 2
