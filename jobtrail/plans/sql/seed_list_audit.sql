SELECT slug,
       count(*) AS entries,
       count(*) FILTER (WHERE verified) AS verified_entries,
       count(*) FILTER (WHERE verified IS NULL) AS null_flags,
       count(*) FILTER (WHERE verified) AS fetches_per_run,
       coalesce(slug IS NULL OR slug = '' OR regexp_matches(slug, '^\s|\s$') OR slug <> lower(slug), true) AS untidy
FROM board_seeds
GROUP BY slug
