WITH {observations},
replies AS (SELECT DISTINCT company AS company_slug, dt FROM board_snapshots),
prev AS (SELECT company_slug, dt, lag(dt) OVER (PARTITION BY company_slug ORDER BY dt) AS prev_dt FROM replies),
listings AS (SELECT DISTINCT company_slug, dt, job_id FROM obs),
firsts AS (SELECT company_slug, job_id, min(dt) AS first_dt FROM listings GROUP BY ALL)
SELECT p.company_slug, p.dt,
       (SELECT count(*) FROM listings l WHERE l.company_slug = p.company_slug AND l.dt = p.dt) AS listed,
       (SELECT count(*) FROM firsts f WHERE f.company_slug = p.company_slug AND f.first_dt = p.dt) AS new,
       CASE WHEN p.prev_dt IS NULL THEN 0 ELSE
           (SELECT count(*) FROM listings l WHERE l.company_slug = p.company_slug AND l.dt = p.prev_dt
              AND NOT EXISTS (SELECT 1 FROM listings m WHERE m.company_slug = p.company_slug
                                AND m.dt = p.dt AND m.job_id IS NOT DISTINCT FROM l.job_id)) END AS vanished
FROM prev AS p
