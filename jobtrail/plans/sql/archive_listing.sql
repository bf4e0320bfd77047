SELECT path, md5, bytes FROM local_files
WHERE regexp_full_match(path, '(extracted/.*\.json\.gz|runs/[^/]+\.jsonl|runs/[^/]+\.meta\.json)')
