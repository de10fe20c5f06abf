WITH {{classified_objects}}
SELECT s.database, c.table_name, list_sort(list(DISTINCT c.bucket || '/' || c.source || '/' || c.domain)) AS datasets,
       CAST(count(DISTINCT c.bucket || '/' || c.source || '/' || c.domain) AS INTEGER) AS datasets_count
FROM classified c JOIN settings s USING (bucket)
WHERE c.action IN ('catalog', 'convert') AND s.database IS NOT NULL
GROUP BY s.database, c.table_name
HAVING count(DISTINCT c.bucket || '/' || c.source || '/' || c.domain) > 1
