-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', start_at) AS start_at, timezone('UTC', end_at) AS end_at) FROM (
    WITH {{classified_objects}},
    ordered AS (
        SELECT bucket, source, domain, modified_at, size,
               CASE WHEN lag(modified_at) OVER w IS NULL
                      OR epoch_us(modified_at) - epoch_us(lag(modified_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS start
        FROM classified WHERE action IN ('catalog', 'convert')
        WINDOW w AS (PARTITION BY bucket, source, domain ORDER BY modified_at)
    ),
    numbered AS (
        SELECT *, sum(start) OVER (PARTITION BY bucket, source, domain ORDER BY modified_at
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst_no
        FROM ordered
    )
    SELECT bucket, source, domain, CAST(burst_no AS INTEGER) AS burst_no, min(modified_at) AS start_at,
           max(modified_at) AS end_at, count(*) AS files, sum(size) AS bytes
    FROM numbered GROUP BY bucket, source, domain, burst_no
)
