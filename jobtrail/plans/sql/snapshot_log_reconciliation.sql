WITH s AS (
    SELECT run_id, company, count(*) AS n_snap,
           min(coalesce(len(data.jobs), 0)) AS min_jobs, max(coalesce(len(data.jobs), 0)) AS max_jobs
    FROM board_snapshots GROUP BY ALL
),
g AS (
    SELECT run_id, slug AS company, count(*) AS n_log,
           count(*) FILTER (WHERE status IN ('ok', 'ok_empty')) AS n_ok,
           bool_or(status IN ('ok', 'ok_empty') AND job_count IS NULL) AS ok_null_count,
           min(job_count) FILTER (WHERE status IN ('ok', 'ok_empty')) AS min_logged,
           max(job_count) FILTER (WHERE status IN ('ok', 'ok_empty')) AS max_logged,
           count(*) FILTER (WHERE status = 'ok') AS n_ok_status,
           count(*) FILTER (WHERE status = 'ok_empty') AS n_empty_status
    FROM run_log GROUP BY ALL
),
p AS (
    SELECT coalesce(s.run_id, g.run_id) AS run_id, coalesce(s.company, g.company) AS company, s.*, g.*
    FROM s FULL OUTER JOIN g ON s.run_id = g.run_id AND s.company = g.company
)
SELECT run_id, company, 'snapshot_without_log' AS problem FROM p WHERE n_snap > 0 AND n_log IS NULL
UNION ALL
SELECT run_id, company, 'log_without_snapshot' FROM p WHERE n_ok > 0 AND n_snap IS NULL
UNION ALL
SELECT run_id, company, 'count_mismatch' FROM p
WHERE n_snap > 0 AND n_ok > 0 AND (min_logged <> max_jobs OR max_logged <> min_jobs OR min_jobs <> max_jobs OR ok_null_count)
UNION ALL
SELECT run_id, company, 'status_mismatch' FROM p
WHERE n_snap > 0 AND ((n_ok_status > 0 AND min_jobs = 0) OR (n_empty_status > 0 AND max_jobs > 0))
UNION ALL
SELECT run_id, company, 'repeated_log' FROM p WHERE n_log > 1
UNION ALL
SELECT run_id, company, 'repeated_snapshot' FROM p WHERE n_snap > 1
