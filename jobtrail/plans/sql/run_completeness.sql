SELECT run_id, status,
       coalesce(status = 'completed' AND logged_companies = expected_companies, false) AS is_whole,
       expected_companies - logged_companies AS missing_companies
FROM run_manifests
