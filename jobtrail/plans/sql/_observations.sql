-- Shared CTEs: `jobs` is one row per element of data.jobs; `obs` is the
-- observation history with its content hash and the raw body beside it.
jobs AS (
    SELECT s.run_id, s.company, s.extracted_at, s.dt, unnest(s.data.jobs) AS j
    FROM board_snapshots AS s
),
located AS (
    SELECT *,
        str_split(regexp_replace(trim(j.location.name), '[ \t\n\f\r]*[|;][ \t\n\f\r]*', ';', 'g'), ';') AS loc_items,
        list_sort(list_transform(j.departments, lambda d: d.name)) AS dept_names,
        list_sort(list_transform(j.offices, lambda o: o.name)) AS office_names
    FROM jobs
),
obs AS (
    SELECT
        run_id,
        company AS company_slug,
        dt,
        extracted_at::TIMESTAMPTZ AS extracted_at,
        j.company_name AS company_name,
        j.absolute_url AS absolute_url,
        j.employment AS employment,
        j.language AS language,
        j.id AS job_id,
        j.title AS title,
        loc_items AS location,
        j.updated_at::TIMESTAMPTZ AS updated_at,
        j.first_published::TIMESTAMPTZ AS first_published,
        md5(coalesce(j.title, '')
            || '||' || coalesce(regexp_replace(trim(j.content), '[ \t\n\f\r]+', ' ', 'g'), '')
            || '||' || coalesce(array_to_string(list_sort(loc_items), ','), '')
            || '||' || coalesce(array_to_string(dept_names, ','), '')
            || '||' || coalesce(array_to_string(office_names, ','), '')
            || '||' || coalesce(j.absolute_url, '')) AS content_hash,
        j.content AS content,
        dept_names AS departments,
        office_names AS offices,
        j.internal_job_id AS internal_job_id
    FROM located
)
