WITH {observations},
texts AS (SELECT DISTINCT content FROM obs),
{words},
seen AS (
    SELECT date_trunc('month', dt)::DATE AS month, job_id, content,
           coalesce(regexp_matches(title, '(?i)(^|[^\pL\pN])(data|analytics|analyst|bi|ml|machine learning)([^\pL\pN]|$)'), false) AS data_role
    FROM obs WHERE job_id IS NOT NULL
),
roles AS (SELECT month, job_id, bool_or(data_role) AS data_role FROM seen GROUP BY ALL),
totals AS (SELECT month, count(*) FILTER (WHERE data_role) AS d, count(*) FILTER (WHERE NOT data_role) AS o FROM roles GROUP BY month),
having_it AS (SELECT DISTINCT month, job_id, unnest(words) AS word FROM seen JOIN body_words USING (content))
SELECT month, word, count(*) FILTER (WHERE data_role) AS data_postings, count(*) FILTER (WHERE NOT data_role) AS other_postings,
       count(*) FILTER (WHERE data_role) / nullif(d, 0) AS data_share, count(*) FILTER (WHERE NOT data_role) / nullif(o, 0) AS other_share
FROM having_it JOIN roles USING (month, job_id) JOIN totals USING (month) GROUP BY month, word, d, o
