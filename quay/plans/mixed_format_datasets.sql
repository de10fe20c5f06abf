WITH classified AS (
    SELECT bucket, key,
           string_split(key, '/') AS seg,
           lower(CASE WHEN contains(string_split(key, '/')[-1], '.')
                      THEN regexp_extract(string_split(key, '/')[-1], '\.([^.]*)$', 1)
                      ELSE string_split(key, '/')[-1] END) AS extension
    FROM (SELECT DISTINCT bucket, key FROM landed_objects)
),
catalogable AS (
    SELECT bucket, seg[1] AS source, seg[2] AS domain, extension FROM classified
    WHERE len(seg) >= 3 AND seg[-1] <> ''
      AND NOT ends_with(seg[2], '-gen-raw')
      AND len(list_filter(seg[1:len(seg) - 1], lambda x: starts_with(x, '.'))) = 0
      AND extension NOT IN ('xml', 'xls', 'xlsx', 'md')
),
per_ext AS (
    SELECT bucket, source, domain, extension, count(*) AS n FROM catalogable GROUP BY ALL
)
SELECT bucket, source, domain, CAST(sum(n) AS BIGINT) AS files,
       list(extension || ':' || CAST(n AS VARCHAR) ORDER BY extension) AS extensions
FROM per_ext GROUP BY bucket, source, domain HAVING count(*) > 1
