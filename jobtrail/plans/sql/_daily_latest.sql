-- Shared CTE `daily`: per job and date, the latest observation that date.
daily AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id, dt ORDER BY extracted_at DESC, run_id DESC) AS rn_day
        FROM obs
    ) WHERE rn_day = 1
)
