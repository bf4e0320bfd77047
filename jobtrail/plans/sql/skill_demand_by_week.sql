WITH skills(skill) AS (VALUES ('SQL'), ('Python'), ('dbt'), ('Spark'), ('Kafka'), ('Airflow'),
    ('Snowflake'), ('BigQuery'), ('Databricks'), ('Looker'), ('Tableau'), ('Power BI'), ('Terraform'),
    ('Kubernetes'), ('Docker'), ('AWS'), ('GCP'), ('Azure'), ('Scala'), ('Java'), ('TypeScript'),
    ('PostgreSQL'), ('Flink'), ('Redshift'), ('Pandas')),
jobs AS (SELECT s.dt, unnest(s.data.jobs) AS j FROM board_snapshots AS s),
obs AS (SELECT j.id AS job_id, date_trunc('week', dt)::DATE AS week_start, j.content AS content FROM jobs),
bodies AS (SELECT DISTINCT content FROM obs WHERE content IS NOT NULL),
body_skills AS (
    SELECT b.content, s.skill FROM bodies b, skills s
    WHERE regexp_matches(b.content, '(?i)(^|[^\pL\pN])' || s.skill || '([^\pL\pN]|$)')
),
week_totals AS (SELECT week_start, count(DISTINCT job_id) AS week_postings FROM obs GROUP BY week_start),
mentions AS (
    SELECT DISTINCT o.week_start, bs.skill, o.job_id FROM obs o JOIN body_skills bs ON bs.content = o.content
)
SELECT m.week_start, m.skill, count(*) AS postings, w.week_postings,
       count(*) / w.week_postings AS share
FROM mentions m JOIN week_totals w USING (week_start)
GROUP BY m.week_start, m.skill, w.week_postings
