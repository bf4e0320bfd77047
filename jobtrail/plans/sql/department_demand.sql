WITH {observations}, {lifecycle}, {mart_core},
depts AS (
    SELECT DISTINCT job_id, company_slug, is_closed, unnest(departments) AS department FROM mart_core
)
SELECT department, count(*) AS postings, count(*) FILTER (WHERE NOT is_closed) AS open_postings,
       count(DISTINCT company_slug) AS boards
FROM depts WHERE department IS NOT NULL GROUP BY department
