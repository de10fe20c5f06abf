WITH runs AS (
    SELECT DISTINCT ON (run_id) *, CAST(timezone('UTC', started_at) AS DATE) AS day FROM handler_runs
),
per_day AS (
    SELECT stage, day, count(*) AS runs,
           count(*) FILTER (WHERE status <> 200) AS failures,
           count(DISTINCT (bucket, key)) AS objects
    FROM runs GROUP BY stage, day
),
errors AS (
    SELECT stage, day, error, count(*) AS n
    FROM runs WHERE status <> 200 AND error IS NOT NULL GROUP BY stage, day, error
),
top AS (
    SELECT stage, day, error AS top_error
    FROM (SELECT *, row_number() OVER (PARTITION BY stage, day ORDER BY n DESC, error ASC) AS rn FROM errors)
    WHERE rn = 1
)
SELECT p.stage, p.day, p.runs, p.failures, p.failures / p.runs AS failure_rate, p.objects, t.top_error
FROM per_day p LEFT JOIN top t USING (stage, day)
