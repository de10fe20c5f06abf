WITH {{classified_objects}},
volumes AS (
    SELECT s.tenant, c.bucket, c.source, c.domain, sum(c.size) AS bytes, count(*) AS files
    FROM classified c JOIN settings s USING (bucket)
    WHERE c.action IN ('catalog', 'convert') AND s.tenant IS NOT NULL
    GROUP BY s.tenant, c.bucket, c.source, c.domain
)
SELECT tenant, CAST(rank AS INTEGER) AS rank, bucket, source, domain, bytes, files
FROM (SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY bytes DESC, files DESC, bucket, source, domain)
                AS rank FROM volumes)
WHERE rank <= 10
