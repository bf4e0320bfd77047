WITH {observations}, {lifecycle},
weeks AS (
    SELECT job_id, company_slug, first_seen, last_seen, is_closed,
           unnest(generate_series(date_trunc('week', first_seen), date_trunc('week', last_seen),
                                  INTERVAL 7 DAY))::DATE AS week_start
    FROM lifecycle
)
SELECT company_slug, week_start, count(*) AS listed,
       count(*) FILTER (WHERE date_trunc('week', first_seen)::DATE = week_start) AS opened,
       count(*) FILTER (WHERE is_closed AND date_trunc('week', last_seen)::DATE = week_start) AS closed,
       count(*) FILTER (WHERE date_trunc('week', first_seen)::DATE = week_start)
         - count(*) FILTER (WHERE is_closed AND date_trunc('week', last_seen)::DATE = week_start) AS net_change
FROM weeks GROUP BY company_slug, week_start
