WITH {observations}, {lifecycle}, {mart_core}
SELECT job_id, company_slug, CAST(len(location) AS INTEGER) AS items,
       CAST(len(list_distinct(list_filter(location, lambda x: x <> ''))) AS BIGINT) AS distinct_items,
       list_contains(location, '') AS has_empty_item
FROM mart_core WHERE len(location) >= 2
