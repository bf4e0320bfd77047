WITH {observations},
g AS (
    SELECT content_hash,
           count(DISTINCT coalesce(to_json(departments), 'null')) AS department_variants,
           count(DISTINCT coalesce(to_json(offices), 'null')) AS office_variants
    FROM obs GROUP BY content_hash
)
SELECT * FROM g WHERE department_variants >= 2 OR office_variants >= 2
