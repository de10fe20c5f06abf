WITH {{classified_objects}}
SELECT bucket, regexp_extract(key, '^(.*)/[^/]*$', 1) AS directory, count(*) AS files, sum(size) AS total_bytes,
       median(size) AS median_bytes, count(*) FILTER (WHERE size < 1048576) AS small_files
FROM classified WHERE action = 'catalog'
GROUP BY bucket, regexp_extract(key, '^(.*)/[^/]*$', 1)
HAVING count(*) >= 10 AND median(size) < 1048576
