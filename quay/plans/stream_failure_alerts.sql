WITH runs AS (SELECT DISTINCT ON (run_id) * FROM handler_runs),
failed AS (
    SELECT stage, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', started_at)) AS window_start, bucket, key
    FROM runs WHERE status <> 200
)
SELECT stage, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS failures,
       count(DISTINCT (bucket, key)) AS objects
FROM failed GROUP BY stage, window_start HAVING count(*) >= 5
