-- Shared CTE `mart_core`: one row per posting with the mart's lifecycle,
-- latest attributes and the content row's names (no plain text).
latest_obs AS (
    SELECT *, row_number() OVER (PARTITION BY job_id, company_slug
                                 ORDER BY dt DESC, extracted_at DESC, run_id DESC) AS rn_latest
    FROM obs
),
content_names AS (
    SELECT content_hash, min(departments) AS departments, min(offices) AS offices
    FROM obs GROUP BY content_hash
),
mart_core AS (
    SELECT l.job_id, l.company_slug, a.company_name, a.title, a.absolute_url, a.employment,
           a.language, a.location, a.first_published, c.departments, c.offices,
           l.first_seen, l.last_seen, l.is_closed,
           CAST(date_diff('day', l.first_seen, l.last_seen) + 1 AS BIGINT) AS days_observed
    FROM lifecycle AS l
    JOIN latest_obs AS a ON a.job_id = l.job_id AND a.company_slug = l.company_slug AND a.rn_latest = 1
    LEFT JOIN content_names AS c ON c.content_hash = a.content_hash
)
