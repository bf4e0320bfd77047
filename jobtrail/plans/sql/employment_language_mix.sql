WITH {observations}, {lifecycle}, {mart_core}
SELECT employment, language, count(*) AS postings, count(*) FILTER (WHERE NOT is_closed) AS open_postings
FROM mart_core GROUP BY employment, language
