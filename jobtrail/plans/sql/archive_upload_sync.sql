SELECT l.path,
       CASE WHEN r.path IS NULL THEN 'upload'
            WHEN l.path LIKE '%.meta.json' AND l.md5 IS DISTINCT FROM r.md5 THEN 'upload'
            ELSE 'skip' END AS action
FROM local_files l LEFT JOIN remote_objects r ON l.path = r.path
WHERE regexp_full_match(l.path, '(extracted/.*\.json\.gz|runs/[^/]+\.jsonl|runs/[^/]+\.meta\.json)')
