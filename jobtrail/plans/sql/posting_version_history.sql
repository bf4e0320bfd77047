WITH {observations}, {daily_latest},
marked AS (
    SELECT job_id, dt, content_hash,
           CASE WHEN lag(content_hash) OVER (PARTITION BY job_id ORDER BY dt) IS NOT DISTINCT FROM content_hash
                THEN 0 ELSE 1 END AS starts
    FROM daily
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY job_id ORDER BY dt ROWS UNBOUNDED PRECEDING) AS version_no
    FROM marked
),
versions AS (
    SELECT job_id, version_no, any_value(content_hash) AS content_hash,
           min(dt) AS valid_from, max(dt) AS last_seen_in_version
    FROM numbered GROUP BY job_id, version_no
)
SELECT job_id, CAST(version_no AS BIGINT) AS version_no, content_hash, valid_from, last_seen_in_version,
       lead(valid_from) OVER (PARTITION BY job_id ORDER BY version_no) AS valid_to,
       lead(valid_from) OVER (PARTITION BY job_id ORDER BY version_no) IS NULL AS is_current
FROM versions
