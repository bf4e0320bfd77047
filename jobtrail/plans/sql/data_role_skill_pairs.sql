WITH skills AS (SELECT unnest(['SQL', 'Python', 'dbt', 'Spark', 'Kafka', 'Airflow', 'Snowflake', 'BigQuery',
    'Databricks', 'Looker', 'Tableau', 'Power BI', 'Terraform', 'Kubernetes', 'Docker', 'AWS', 'GCP', 'Azure',
    'Scala', 'Java', 'TypeScript', 'PostgreSQL', 'Flink', 'Redshift', 'Pandas']) AS skill),
jobs AS (SELECT unnest(data.jobs) AS j FROM board_snapshots),
seen AS (SELECT DISTINCT j.id AS job_id, j.title AS title, j.content AS content FROM jobs WHERE j.id IS NOT NULL),
roles AS (
    SELECT DISTINCT job_id FROM seen
    WHERE regexp_matches(title, '(?i)(^|[^\pL\pN])(data|analytics|analyst|bi|ml|machine learning)([^\pL\pN]|$)')
),
asks AS (
    SELECT DISTINCT job_id, skill FROM seen JOIN roles USING (job_id), skills
    WHERE regexp_matches(content, '(?i)(^|[^\pL\pN])' || skill || '([^\pL\pN]|$)')
),
single AS (SELECT skill, count(*) AS n FROM asks GROUP BY skill),
pairs AS (
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
    FROM asks a JOIN asks b ON a.job_id = b.job_id AND a.skill < b.skill GROUP BY ALL
)
SELECT skill_a, skill_b, postings, a.n AS postings_a, b.n AS postings_b,
       postings * (SELECT count(*) FROM roles) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.skill = skill_a JOIN single b ON b.skill = skill_b
