WITH {observations},
mark AS (
    SELECT min(dt) + CAST(floor(date_diff('day', min(dt), max(dt)) / 2) AS INTEGER) AS k FROM board_snapshots
),
stored AS (SELECT DISTINCT content_hash FROM obs WHERE dt < (SELECT k FROM mark))
SELECT content_hash, min(dt) AS first_seen_dt, min(content) AS content
FROM obs
WHERE dt >= (SELECT k FROM mark) AND content_hash NOT IN (SELECT content_hash FROM stored)
GROUP BY content_hash
