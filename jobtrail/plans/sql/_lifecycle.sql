-- Shared CTE `lifecycle` over `obs`: each posting's first and last date, the
-- board it was last seen on, and whether that board was fetched later.
board_reach AS (
    SELECT slug, max(CAST(timezone('UTC', extracted_at::TIMESTAMPTZ) AS DATE)) AS reached
    FROM run_log WHERE status IN ('ok', 'ok_empty') GROUP BY slug
),
last_sightings AS (
    SELECT job_id, min(dt) AS first_seen,
           max({'dt': dt, 'at': extracted_at, 'run': run_id, 'board': company_slug}) AS sighting
    FROM obs GROUP BY job_id
),
lifecycle AS (
    SELECT job_id, sighting.board AS company_slug, first_seen, sighting.dt AS last_seen,
           coalesce(reached > sighting.dt, false) AS is_closed
    FROM last_sightings LEFT JOIN board_reach ON slug = sighting.board
)
