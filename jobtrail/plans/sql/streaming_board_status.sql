WITH l AS (SELECT slug, status, logged_at::TIMESTAMPTZ AS logged_at FROM run_log)
SELECT slug,
       arg_max(status, (logged_at, status)) AS last_status,
       max(logged_at) AS last_logged_at,
       max(logged_at) FILTER (WHERE status IN ('ok', 'ok_empty')) AS last_ok_at
FROM l GROUP BY slug
