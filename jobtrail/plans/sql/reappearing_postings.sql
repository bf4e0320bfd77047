WITH {observations},
replies AS (SELECT DISTINCT company AS company_slug, dt FROM board_snapshots),
seen AS (SELECT DISTINCT job_id, company_slug, dt FROM obs),
bounds AS (SELECT job_id, company_slug, min(dt) AS lo, max(dt) AS hi FROM seen GROUP BY ALL),
gap_days AS (
    SELECT b.job_id, b.company_slug, r.dt
    FROM bounds b JOIN replies r ON r.company_slug = b.company_slug AND r.dt > b.lo AND r.dt < b.hi
    WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.job_id = b.job_id AND s.company_slug = b.company_slug AND s.dt = r.dt)
),
ranked AS (
    SELECT g.*, (SELECT count(*) FROM replies r WHERE r.company_slug = g.company_slug AND r.dt <= g.dt) AS reply_rank
    FROM gap_days g
),
runs AS (
    SELECT *, reply_rank - row_number() OVER (PARTITION BY job_id, company_slug ORDER BY dt) AS run_key
    FROM ranked
),
run_spans AS (
    SELECT job_id, company_slug, run_key, count(*) AS n, min(dt) AS a, max(dt) AS b FROM runs GROUP BY ALL
)
SELECT job_id, company_slug, CAST(sum(n) AS BIGINT) AS gap_dates, count(*) AS gaps,
       CAST(max(date_diff('day', a, b) + 1) AS BIGINT) AS longest_gap_days
FROM run_spans GROUP BY job_id, company_slug
