WITH {observations}, {lifecycle},
latest AS (
    SELECT * FROM obs WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY dt DESC, extracted_at DESC, run_id DESC) = 1
),
texts AS (
    SELECT job_id, o.company_slug, title, coalesce(title, '') || ' ' || coalesce(content, '') AS content
    FROM latest o JOIN lifecycle l USING (job_id) WHERE NOT l.is_closed
),
{words},
asked AS (SELECT unnest(['analytics', 'engineer', 'dbt', 'snowflake']) AS word),
found AS (
    SELECT job_id, word, len(list_filter(words, lambda w: w = word)) AS f, len(words) AS l
    FROM body_words, asked WHERE list_contains(words, word)
),
totals AS (SELECT count(*) AS n_all, avg(len(words)) AS mean_l FROM body_words),
spread AS (SELECT word, count(*) AS n FROM found GROUP BY word),
scored AS (
    SELECT job_id, round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean_l))), 6) AS score
    FROM found JOIN spread USING (word), totals GROUP BY job_id
)
SELECT row_number() OVER (ORDER BY score DESC, job_id) AS rank, job_id, company_slug, title, score
FROM scored JOIN body_words USING (job_id) WHERE score > 0
ORDER BY score DESC, job_id LIMIT 50
