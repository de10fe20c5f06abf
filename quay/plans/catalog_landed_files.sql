WITH {{classified_objects}},
entries AS (
    SELECT s.database, c.table_name, c.partition_values, to_json(c.partition_values) AS pv, bucket, c.key
    FROM classified c JOIN settings s USING (bucket)
    WHERE c.action = 'catalog' AND s.database IS NOT NULL
),
registered_tables AS (SELECT DISTINCT database, table_name FROM catalog_tables),
listed_tables AS (SELECT database, table_name, count(DISTINCT (bucket, key)) AS files FROM entries GROUP BY database, table_name),
table_rows AS (
    SELECT coalesce(l.database, r.database) AS database, coalesce(l.table_name, r.table_name) AS table_name,
           'table' AS level, CAST([] AS VARCHAR[]) AS partition_values,
           CASE WHEN l.table_name IS NOT NULL AND r.table_name IS NOT NULL THEN 'kept'
                WHEN l.table_name IS NOT NULL THEN 'added' ELSE 'dropped' END AS status,
           r.table_name IS NULL AS new_table, coalesce(l.files, 0) AS files
    FROM listed_tables l FULL OUTER JOIN registered_tables r
      ON l.database = r.database AND l.table_name = r.table_name
),
listed_partitions AS (
    SELECT database, table_name, pv, any_value(partition_values) AS vals, count(DISTINCT (bucket, key)) AS files
    FROM entries WHERE len(partition_values) > 0 GROUP BY database, table_name, pv
),
registered_partitions AS (
    SELECT DISTINCT database, table_name, to_json(from_json(partition_values, '["VARCHAR"]')) AS pv,
           from_json(partition_values, '["VARCHAR"]') AS vals
    FROM catalog_partitions WHERE len(from_json(partition_values, '["VARCHAR"]')) > 0
),
partition_rows AS (
    SELECT coalesce(l.database, r.database) AS database, coalesce(l.table_name, r.table_name) AS table_name,
           'partition' AS level, coalesce(l.vals, r.vals) AS partition_values,
           CASE WHEN l.pv IS NOT NULL AND r.pv IS NOT NULL THEN 'kept'
                WHEN l.pv IS NOT NULL THEN 'added' ELSE 'dropped' END AS status,
           coalesce(l.files, 0) AS files
    FROM listed_partitions l FULL OUTER JOIN registered_partitions r
      ON l.database = r.database AND l.table_name = r.table_name AND l.pv = r.pv
)
SELECT * FROM table_rows
UNION ALL
SELECT p.database, p.table_name, p.level, p.partition_values, p.status, t.table_name IS NULL AS new_table, p.files
FROM partition_rows p LEFT JOIN registered_tables t ON t.database = p.database AND t.table_name = p.table_name
