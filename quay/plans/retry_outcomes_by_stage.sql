WITH runs AS (SELECT DISTINCT ON (run_id) * FROM handler_runs),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY bucket, key, stage ORDER BY started_at, attempt, run_id) AS pos
    FROM runs
),
groups AS (
    SELECT bucket, key, stage, min(pos) FILTER (WHERE status = 200) AS ok_pos,
           first(status ORDER BY pos) AS first_status
    FROM ordered GROUP BY bucket, key, stage
)
SELECT stage, count(*) AS objects, count(*) FILTER (WHERE first_status = 200) AS first_try,
       count(*) FILTER (WHERE first_status <> 200 AND ok_pos IS NOT NULL) AS recovered,
       count(*) FILTER (WHERE ok_pos IS NULL) AS never_succeeded,
       avg(ok_pos) FILTER (WHERE first_status <> 200 AND ok_pos IS NOT NULL) AS mean_runs_to_success,
       max(ok_pos) FILTER (WHERE first_status <> 200 AND ok_pos IS NOT NULL) AS max_runs_to_success
FROM groups GROUP BY stage
