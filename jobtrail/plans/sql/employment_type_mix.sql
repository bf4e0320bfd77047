WITH {observations}, {lifecycle}, {mart_core},
typed AS (
    SELECT is_closed, employment,
           nullif(regexp_replace(lower(trim(employment)), '[-_ ]+', '_', 'g'), '') AS employment_type
    FROM mart_core
)
SELECT employment_type, count(*) AS postings, count(*) FILTER (WHERE NOT is_closed) AS open_postings,
       count(DISTINCT employment) AS spellings
FROM typed GROUP BY employment_type
