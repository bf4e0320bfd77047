WITH {observations},
latest AS (
    SELECT company_slug AS company, job_id, content FROM obs WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_slug, job_id ORDER BY dt DESC, extracted_at DESC, run_id DESC) = 1
),
pieces AS (
    SELECT company, job_id, trim(regexp_replace(unnest(regexp_split_to_array({unescape({unescape({unescape(content)})})}, '<[^>]*>')),
        '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS passage
    FROM latest WHERE content IS NOT NULL
),
boards AS (SELECT company, count(*) AS board_postings FROM latest WHERE content IS NOT NULL GROUP BY company)
SELECT company, passage, count(DISTINCT job_id) AS postings, board_postings, count(DISTINCT job_id) / board_postings AS share
FROM pieces JOIN boards USING (company) WHERE passage != ''
GROUP BY company, passage, board_postings
HAVING count(DISTINCT job_id) > 1 AND 2 * count(DISTINCT job_id) > board_postings
