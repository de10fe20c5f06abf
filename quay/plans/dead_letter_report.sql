-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', first_at) AS first_at, timezone('UTC', last_at) AS last_at) FROM (
    WITH runs AS (SELECT DISTINCT ON (run_id) * FROM handler_runs)
    SELECT bucket, key, stage, count(*) AS attempts, min(started_at) AS first_at, max(started_at) AS last_at,
           first(error ORDER BY started_at DESC, attempt DESC, run_id DESC) AS last_error
    FROM runs
    GROUP BY bucket, key, stage
    HAVING count(*) FILTER (WHERE status = 200) = 0 AND count(*) FILTER (WHERE status <> 200) >= 10
)
