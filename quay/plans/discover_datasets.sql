WITH {{classified_objects}},
entries AS (
    SELECT DISTINCT c.bucket, c.source, c.domain, s.database, c.table_name, c.key, c.extension, to_json(c.partition_values) AS pv
    FROM classified c JOIN settings s USING (bucket)
    WHERE c.action = 'catalog' AND s.database IS NOT NULL
),
datasets AS (
    SELECT bucket, source, domain, database, table_name, count(DISTINCT key) AS files,
           list_sort(list(DISTINCT extension)) AS formats,
           count(DISTINCT CASE WHEN pv <> '[]' AND NOT EXISTS (
               SELECT 1 FROM catalog_partitions p WHERE p.database = entries.database AND p.table_name = entries.table_name
                 AND to_json(from_json(p.partition_values, '["VARCHAR"]')) = entries.pv) THEN pv END) AS new_partitions
    FROM entries GROUP BY ALL
),
known AS (
    SELECT *, EXISTS (SELECT 1 FROM catalog_tables t WHERE t.database = d.database
                      AND t.location = 's3://' || d.bucket || '/' || d.source || '/' || d.domain || '/') AS known
    FROM datasets d
)
SELECT *, CASE WHEN NOT known THEN 'create_table' WHEN new_partitions > 0 THEN 'add_partitions' ELSE 'none' END AS next_step
FROM known
