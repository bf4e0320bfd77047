SELECT run_id, count(*) AS logged_companies,
       count(*) FILTER (WHERE status = 'failed') AS failed_companies,
       2 * count(*) FILTER (WHERE status = 'failed') > count(*) AS run_failed
FROM run_log GROUP BY run_id
