WITH {{classified_objects}},
vals AS (
    SELECT bucket, source, domain, modified_at,
           partition_values[list_position(partition_keys, 'year')] AS y,
           partition_values[list_position(partition_keys, 'month')] AS m,
           partition_values[list_position(partition_keys, 'day')] AS d,
           partition_values[list_position(partition_keys, 'dt')] AS dt,
           partition_values[list_position(partition_keys, 'partition_0')] AS p0,
           partition_values[list_position(partition_keys, 'partition_1')] AS p1,
           partition_values[list_position(partition_keys, 'partition_2')] AS p2
    FROM classified WHERE action = 'catalog'
),
periods AS (
    SELECT *,
        CASE WHEN y IS NOT NULL THEN
                CASE WHEN regexp_matches(y, '^\d{4}$')
                      AND (m IS NOT NULL OR d IS NULL)
                      AND (m IS NULL OR regexp_matches(m, '^\d{1,2}$'))
                      AND (d IS NULL OR regexp_matches(d, '^\d{1,2}$'))
                     THEN try_cast(y || '-' || lpad(coalesce(m, '01'), 2, '0') || '-' || lpad(coalesce(d, '01'), 2, '0')
                                   AS DATE) END
             WHEN dt IS NOT NULL THEN
                CASE WHEN regexp_matches(dt, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(dt AS DATE) END
             WHEN p0 IS NOT NULL THEN
                CASE WHEN regexp_matches(p0, '^\d{4}$')
                      AND (p1 IS NOT NULL OR p2 IS NULL)
                      AND (p1 IS NULL OR regexp_matches(p1, '^\d{2}$'))
                      AND (p2 IS NULL OR regexp_matches(p2, '^\d{2}$'))
                     THEN try_cast(p0 || '-' || coalesce(p1, '01') || '-' || coalesce(p2, '01') AS DATE) END
        END AS start,
        CASE WHEN y IS NOT NULL THEN CASE WHEN d IS NOT NULL THEN 'day' WHEN m IS NOT NULL THEN 'month' ELSE 'year' END
             WHEN dt IS NOT NULL THEN 'day'
             WHEN p0 IS NOT NULL THEN CASE WHEN p2 IS NOT NULL THEN 'day' WHEN p1 IS NOT NULL THEN 'month'
                                           ELSE 'year' END
        END AS unit
    FROM vals
),
late AS (
    SELECT bucket, source, domain,
           (epoch_us(modified_at) - epoch_us(CAST(CASE unit WHEN 'day' THEN start + INTERVAL 1 DAY
                                                             WHEN 'month' THEN start + INTERVAL 1 MONTH
                                                             ELSE start + INTERVAL 1 YEAR END AS TIMESTAMP)))
               / 3600000000.0 AS lateness_hours
    FROM periods WHERE start IS NOT NULL
)
SELECT bucket, source, domain, count(*) AS files, count(*) FILTER (WHERE lateness_hours > 24) AS late_files,
       max(lateness_hours) AS max_lateness_hours,
       count(*) FILTER (WHERE lateness_hours > 24) / count(*) AS late_share
FROM late GROUP BY bucket, source, domain
