WITH {observations}, {lifecycle}, {mart_core},
per_t AS (
    SELECT days_observed AS t, count(*) AS n, count(*) FILTER (WHERE is_closed) AS events
    FROM mart_core GROUP BY days_observed
),
risk AS (
    SELECT t, events, sum(n) OVER (ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS at_risk FROM per_t
),
ev AS (SELECT t, events, at_risk, 1 - events / at_risk AS factor FROM risk WHERE events > 0)
SELECT CAST(t AS BIGINT) AS t, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events,
       (SELECT product(e2.factor) FROM ev e2 WHERE e2.t <= ev.t) AS survival
FROM ev
