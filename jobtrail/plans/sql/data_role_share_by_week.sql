WITH {observations},
weekly AS (
    SELECT date_trunc('week', dt)::DATE AS week_start, job_id,
           coalesce(regexp_matches(title, '(?i)(^|[^\pL\pN])(data|analytics|analyst|bi|ml|machine learning)([^\pL\pN]|$)'), false) AS data_role
    FROM obs
),
per_job AS (SELECT week_start, job_id, bool_or(data_role) AS data_role FROM weekly GROUP BY ALL)
SELECT week_start, count(*) AS postings, count(*) FILTER (WHERE data_role) AS data_postings,
       count(*) FILTER (WHERE data_role) / count(*) AS share
FROM per_job GROUP BY week_start
