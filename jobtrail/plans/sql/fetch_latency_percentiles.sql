WITH l AS (
    SELECT slug,
           CASE WHEN status = 'failed' THEN 'failed'
                WHEN status IN ('ok', 'ok_empty') THEN 'success' END AS status_class,
           (epoch_us(logged_at::TIMESTAMPTZ) - epoch_us(extracted_at::TIMESTAMPTZ)) / 1e6 AS seconds
    FROM run_log
)
SELECT slug, status_class, count(*) AS n,
       quantile_cont(seconds, 0.5) AS p50,
       quantile_cont(seconds, 0.95) AS p95,
       max(seconds) AS max_seconds
FROM l WHERE status_class IS NOT NULL
GROUP BY slug, status_class
