WITH replies AS (
    SELECT DISTINCT ON (run_id, company) run_id, company, extracted_at::TIMESTAMPTZ AS told_at,
           list_filter(list_transform(coalesce(data.jobs, []), lambda j: j.id), lambda i: i IS NOT NULL) AS ids,
           coalesce(len(data.jobs), 0) = 0 AS empty
    FROM board_snapshots
),
placed AS (SELECT *, row_number() OVER (PARTITION BY company ORDER BY told_at, run_id) AS place FROM replies),
filled AS (
    SELECT company, place, ids, lead(place) OVER w AS next_place, lead(ids) OVER w AS next_ids
    FROM placed WHERE NOT empty WINDOW w AS (PARTITION BY company ORDER BY place)
)
SELECT f.company, arg_min(p.run_id, p.place) AS first_run_id, min(p.told_at) AS first_at, max(p.told_at) AS last_at, count(*) AS replies,
       any_value(len(list_distinct(f.ids))) AS postings_before,
       any_value(len(list_intersect(list_distinct(f.ids), list_distinct(f.next_ids)))) AS postings_back
FROM filled f JOIN placed p ON p.company = f.company AND p.place > f.place AND p.place < f.next_place
GROUP BY f.company, f.place
HAVING any_value(len(list_intersect(list_distinct(f.ids), list_distinct(f.next_ids)))) > 0
