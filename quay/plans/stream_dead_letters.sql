-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', dead_at) AS dead_at) FROM (
    WITH runs AS (SELECT DISTINCT ON (run_id) * FROM handler_runs),
    ordered AS (
        SELECT *, row_number() OVER (PARTITION BY bucket, key, stage ORDER BY started_at, attempt, run_id) AS pos
        FROM runs
    ),
    first_success AS (
        SELECT bucket, key, stage, min(pos) FILTER (WHERE status = 200) AS ok_pos FROM ordered GROUP BY bucket, key, stage
    ),
    failures AS (
        SELECT o.*, row_number() OVER (PARTITION BY o.bucket, o.key, o.stage ORDER BY o.pos) AS n_failed
        FROM ordered o JOIN first_success f USING (bucket, key, stage)
        WHERE o.status <> 200 AND (f.ok_pos IS NULL OR o.pos < f.ok_pos)
    )
    SELECT bucket, key, stage, started_at AS dead_at, error FROM failures WHERE n_failed = 10
)
