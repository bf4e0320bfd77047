WITH plan AS (
    SELECT CASE WHEN r.path IS NULL THEN 'upload'
                WHEN l.path LIKE '%.meta.json' AND l.md5 IS DISTINCT FROM r.md5 THEN 'upload'
                ELSE 'skip' END AS action
    FROM local_files l LEFT JOIN remote_objects r ON l.path = r.path
    WHERE regexp_full_match(l.path, '(extracted/.*\.json\.gz|runs/[^/]+\.jsonl|runs/[^/]+\.meta\.json)')
)
SELECT (SELECT count(*) FROM plan WHERE action = 'upload') AS to_upload,
       (SELECT count(*) FROM plan WHERE action = 'skip') AS to_skip,
       (SELECT count(*) FROM local_files
         WHERE NOT regexp_full_match(path, '(extracted/.*\.json\.gz|runs/[^/]+\.jsonl|runs/[^/]+\.meta\.json)')) AS not_candidates,
       (SELECT count(*) FROM remote_objects r WHERE NOT EXISTS (SELECT 1 FROM local_files l WHERE l.path = r.path)) AS remote_only,
       CAST(0 AS BIGINT) AS failed,
       false AS sync_failed
