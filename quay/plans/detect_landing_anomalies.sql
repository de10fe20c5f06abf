WITH {{classified_objects}},
span AS (
    SELECT min(CAST(timezone('UTC', modified_at) AS DATE)) AS lo, max(CAST(timezone('UTC', modified_at) AS DATE)) AS hi
    FROM landed_objects
),
files AS (
    SELECT s.tenant, CAST(timezone('UTC', c.modified_at) AS DATE) AS day
    FROM classified c JOIN settings s USING (bucket)
    WHERE NOT ends_with(c.key, '/') AND s.tenant IS NOT NULL
),
counts AS (SELECT tenant, day, count(*) AS objects FROM files GROUP BY tenant, day),
calendar AS (
    SELECT t.tenant, CAST(d.day AS DATE) AS day
    FROM (SELECT DISTINCT tenant FROM counts) t,
         (SELECT unnest(generate_series((SELECT lo FROM span), (SELECT hi FROM span), INTERVAL 1 DAY)) AS day) d
),
daily AS (
    SELECT c.tenant, c.day, coalesce(n.objects, 0) AS objects
    FROM calendar c LEFT JOIN counts n USING (tenant, day)
),
medians AS (SELECT tenant, median(objects) AS m FROM daily GROUP BY tenant),
deviations AS (SELECT d.*, m.m, abs(d.objects - m.m) AS dev FROM daily d JOIN medians m USING (tenant)),
mads AS (SELECT tenant, median(dev) AS mad FROM deviations GROUP BY tenant)
SELECT d.tenant, d.day, CAST(d.objects AS BIGINT) AS objects, CAST(d.m AS DOUBLE) AS median,
       CAST(a.mad AS DOUBLE) AS mad, (d.objects - d.m) / (1.4826 * a.mad) AS score
FROM deviations d JOIN mads a USING (tenant)
WHERE a.mad > 0 AND abs(d.objects - d.m) / (1.4826 * a.mad) > 3.5
