WITH {observations}, {lifecycle},
days AS (
    SELECT unnest(generate_series((SELECT min(first_seen) FROM lifecycle),
                                  (SELECT max(last_seen) FROM lifecycle), INTERVAL 1 DAY))::DATE AS d
)
SELECT d,
       (SELECT count(*) FROM lifecycle WHERE first_seen = d) AS first_seen_count,
       (SELECT count(*) FROM lifecycle WHERE is_closed AND last_seen = d) AS closed_after,
       (SELECT count(*) FROM lifecycle WHERE first_seen <= d AND d <= last_seen) AS open_span
FROM days
