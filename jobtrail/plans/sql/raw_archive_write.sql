SELECT run_id, company, max(dt) AS dt, max(coalesce(len(data.jobs), 0)) AS jobs
FROM board_snapshots GROUP BY run_id, company
