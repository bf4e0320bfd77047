WITH l AS (
    SELECT slug, status, CAST(timezone('UTC', extracted_at::TIMESTAMPTZ) AS DATE) AS d FROM run_log
),
totals AS (
    SELECT slug, count(*) AS runs,
           count(*) FILTER (WHERE status = 'ok') AS ok,
           count(*) FILTER (WHERE status = 'ok_empty') AS ok_empty,
           count(*) FILTER (WHERE status = 'failed') AS failed,
           min(d) AS first_date,
           max(d) FILTER (WHERE status IN ('ok', 'ok_empty')) AS last_ok_date
    FROM l GROUP BY slug
),
days AS (
    SELECT slug, d, bool_and(status = 'failed') AS day_failed FROM l GROUP BY slug, d
),
islands AS (
    SELECT slug, d - CAST(row_number() OVER (PARTITION BY slug ORDER BY d) AS INTEGER) AS island
    FROM days WHERE day_failed
),
longest AS (
    SELECT slug, max(n) AS longest FROM (SELECT slug, island, count(*) AS n FROM islands GROUP BY ALL) GROUP BY slug
),
latest AS (
    SELECT slug, arg_max(day_failed, d) AS currently_failing FROM days GROUP BY slug
)
SELECT t.slug, runs, ok, ok_empty, failed, first_date, last_ok_date,
       CAST(coalesce(longest, 0) AS BIGINT) AS longest_failed_streak, currently_failing
FROM totals t LEFT JOIN longest USING (slug) LEFT JOIN latest USING (slug)
