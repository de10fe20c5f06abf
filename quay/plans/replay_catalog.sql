-- Timestamps are returned as UTC wall-clock values.
WITH {{classified_objects}},
landed AS (
    SELECT s.database, c.table_name, max(o.modified_at) AS landed_at, count(DISTINCT (c.bucket, c.key)) AS files,
           count(DISTINCT CASE WHEN len(c.partition_values) > 0 THEN to_json(c.partition_values) END) AS partitions
    FROM classified c JOIN settings s USING (bucket) JOIN landed_objects o USING (bucket, key)
    WHERE c.action = 'catalog' AND s.database IS NOT NULL
    GROUP BY s.database, c.table_name
),
purges AS (
    SELECT database, table_name, max(modified_at) AS purged_at FROM (
        {{purged_lines}}
    ) WHERE outcome <> 'error' GROUP BY database, table_name
),
known AS (SELECT DISTINCT database, table_name FROM catalog_tables),
every AS (
    SELECT *, coalesce(landed_at >= coalesce(purged_at, landed_at), false) AS registered,
           (database, table_name) IN (SELECT (database, table_name) FROM known) AS was_known
    FROM (SELECT database, table_name FROM landed UNION SELECT * FROM known)
    LEFT JOIN landed USING (database, table_name) LEFT JOIN purges USING (database, table_name)
)
SELECT database, table_name, registered,
       CASE WHEN registered AND was_known THEN 'kept' WHEN registered THEN 'added' WHEN was_known THEN 'dropped' ELSE 'absent' END AS status,
       timezone('UTC', purged_at) AS purged_at,
       CASE WHEN registered THEN files ELSE 0 END AS files, CASE WHEN registered THEN partitions ELSE 0 END AS partitions
FROM every
