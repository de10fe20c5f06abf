WITH {{classified_objects}}
SELECT s.tenant, date_trunc('hour', timezone('UTC', c.modified_at)) AS hour, count(*) AS objects, sum(c.size) AS bytes
FROM classified c LEFT JOIN settings s USING (bucket)
WHERE NOT ends_with(c.key, '/')
GROUP BY s.tenant, date_trunc('hour', timezone('UTC', c.modified_at))
