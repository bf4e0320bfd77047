WITH {observations},
keyed AS (
    SELECT md5(regexp_replace(regexp_replace(content, '^[ \t\n\f\r]+|[ \t\n\f\r]+$', '', 'g'),
                              '[ \t\n\f\r]+', ' ', 'g')) AS body_key,
           absolute_url, company_slug, job_id
    FROM obs WHERE content IS NOT NULL
)
SELECT body_key, count(DISTINCT absolute_url) AS urls, count(DISTINCT company_slug) AS boards,
       count(DISTINCT job_id) AS postings
FROM keyed GROUP BY body_key HAVING count(DISTINCT absolute_url) >= 2
