WITH replies AS (
    SELECT DISTINCT run_id, company, coalesce(len(data.jobs), 0) AS job_count
    FROM board_snapshots
)
SELECT run_id, company, CASE WHEN job_count > 0 THEN 'ok' ELSE 'ok_empty' END AS status,
       CAST(job_count AS BIGINT) AS job_count
FROM replies
