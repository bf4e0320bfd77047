WITH {observations}, {lifecycle}, {mart_core},
places AS (
    SELECT DISTINCT job_id, company_slug, is_closed, unnest(location) AS place FROM mart_core
)
SELECT place, count(*) AS postings, count(*) FILTER (WHERE NOT is_closed) AS open_postings,
       count(DISTINCT company_slug) AS boards
FROM places WHERE place <> '' GROUP BY place
