-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', first_at) AS first_at, timezone('UTC', last_at) AS last_at) FROM (
    WITH {{classified_objects}},
    data AS (SELECT * FROM classified WHERE action IN ('catalog', 'convert')),
    latest AS (SELECT max(modified_at) AS t FROM landed_objects),
    gaps AS (
        SELECT bucket, source, domain,
               (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY bucket, source, domain ORDER BY t))) / 3600000000.0 AS gap
        FROM (SELECT DISTINCT bucket, source, domain, modified_at AS t FROM data)
    )
    SELECT d.bucket, d.source, d.domain, count(*) AS files, min(d.modified_at) AS first_at, max(d.modified_at) AS last_at,
           CAST(count(DISTINCT CAST(timezone('UTC', d.modified_at) AS DATE)) AS INTEGER) AS active_days,
           CAST(floor((epoch_us((SELECT t FROM latest)) - epoch_us(max(d.modified_at))) / 86400000000) AS INTEGER)
               AS days_since_last,
           (SELECT median(g.gap) FROM gaps g WHERE g.bucket = d.bucket AND g.source = d.source AND g.domain = d.domain
                AND g.gap IS NOT NULL) AS median_gap_hours
    FROM data d GROUP BY d.bucket, d.source, d.domain
)
