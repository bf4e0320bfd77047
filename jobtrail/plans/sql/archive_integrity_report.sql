SELECT coalesce(l.path, r.path) AS path,
       CASE WHEN coalesce(l.path, r.path) LIKE 'extracted/%' THEN 'snapshot'
            WHEN coalesce(l.path, r.path) LIKE '%.jsonl' THEN 'run_log'
            WHEN coalesce(l.path, r.path) LIKE '%.meta.json' THEN 'manifest'
            ELSE 'other' END AS kind,
       CASE WHEN r.path IS NULL THEN 'local_only'
            WHEN l.path IS NULL THEN 'remote_only'
            WHEN l.md5 = r.md5 AND l.bytes = r.bytes THEN 'same'
            ELSE 'differs' END AS state,
       l.md5 AS local_md5, r.md5 AS remote_md5
FROM local_files l FULL OUTER JOIN remote_objects r ON l.path = r.path
