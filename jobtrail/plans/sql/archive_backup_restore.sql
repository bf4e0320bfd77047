WITH replies AS (
    SELECT run_id, company, max(coalesce(len(data.jobs), 0)) AS jobs FROM board_snapshots GROUP BY ALL
),
stored AS (SELECT run_id, count(*) AS snapshots, sum(jobs) AS jobs FROM replies GROUP BY run_id),
logged AS (SELECT run_id, count(*) AS log_rows, count(*) FILTER (WHERE status = 'failed') AS failed_rows FROM run_log GROUP BY run_id)
SELECT run_id, coalesce(snapshots, 0) AS snapshots, coalesce(jobs, 0) AS jobs, coalesce(log_rows, 0) AS log_rows,
       coalesce(failed_rows, 0) AS failed_rows, m.status AS manifest_status
FROM stored FULL JOIN logged USING (run_id) FULL JOIN run_manifests m USING (run_id)
