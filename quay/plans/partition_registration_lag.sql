WITH {{classified_objects}},
listed AS (
    SELECT s.database, c.table_name, to_json(c.partition_values) AS pv, min(c.modified_at) AS first_landed
    FROM classified c JOIN settings s USING (bucket)
    WHERE c.action = 'catalog' AND s.database IS NOT NULL
    GROUP BY s.database, c.table_name, to_json(c.partition_values)
),
registered AS (
    SELECT database, table_name, to_json(from_json(partition_values, '["VARCHAR"]')) AS pv,
           min(registered_at) AS registered_at
    FROM catalog_partitions
    GROUP BY database, table_name, to_json(from_json(partition_values, '["VARCHAR"]'))
),
joined AS (
    SELECT l.database, l.table_name, r.registered_at,
           (epoch_us(r.registered_at) - epoch_us(l.first_landed)) / 3600000000.0 AS lag_hours
    FROM listed l LEFT JOIN registered r USING (database, table_name, pv)
)
SELECT database, table_name, count(registered_at) AS partitions, avg(lag_hours) AS mean_lag_hours,
       max(lag_hours) AS max_lag_hours, count(*) FILTER (WHERE registered_at IS NULL) AS unregistered
FROM joined GROUP BY database, table_name HAVING count(registered_at) > 0
