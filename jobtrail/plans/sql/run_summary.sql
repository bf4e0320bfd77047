SELECT run_id,
       count(*) AS logged_companies,
       count(*) FILTER (WHERE status = 'failed') AS failed_companies,
       coalesce(list_sort(list(slug) FILTER (WHERE status = 'failed')), []) AS failed_slugs
FROM run_log
GROUP BY run_id
