WITH {observations},
g AS (
    SELECT content_hash, count(DISTINCT content) AS variants, min(dt) AS first_dt, min(content) AS smallest
    FROM obs GROUP BY content_hash
)
SELECT g.content_hash, g.variants, g.first_dt,
       (SELECT min(dt) FROM obs o WHERE o.content_hash = g.content_hash AND o.content = g.smallest) AS min_body_dt
FROM g WHERE variants >= 2
