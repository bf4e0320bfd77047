WITH c AS (
    SELECT run_id, count(*) AS logged_companies,
           count(*) FILTER (WHERE status = 'failed') AS failed_companies
    FROM run_log GROUP BY run_id
)
SELECT run_id, logged_companies, failed_companies,
       2 * failed_companies > logged_companies AS run_failed
FROM c
