WITH objects AS (
    SELECT bucket, key, any_value(size) AS size FROM landed_objects
    WHERE NOT ends_with(key, '/') GROUP BY bucket, key
),
parts AS (SELECT *, string_split(key, '/') AS seg FROM objects),
named AS (
    SELECT *, seg[1] AS source, seg[2] AS domain, seg[-1] AS file_name,
           lower(CASE WHEN contains(seg[-1], '.') THEN regexp_extract(seg[-1], '\.([^.]*)$', 1) ELSE seg[-1] END)
               AS extension,
           len(list_filter(seg[1:len(seg) - 1], lambda x: starts_with(x, '.'))) > 0 AS dotted
    FROM parts
),
routed AS (
    SELECT *,
        CASE WHEN ends_with(domain, '-gen-raw') THEN 'ignore'
             WHEN dotted THEN CASE WHEN contains(file_name, 'access-config.txt') THEN 'access'
                                   WHEN contains(file_name, 'cleanup.txt') THEN 'purge' ELSE 'ignore' END
             WHEN len(seg) < 3 OR file_name = '' THEN 'ignore'
             WHEN extension IN ('xml', 'xls', 'xlsx', 'md') THEN 'convert'
             ELSE 'catalog' END AS action
    FROM named
)
SELECT bucket,
       CASE WHEN strpos(bucket, '-s3-') > 0 THEN substr(bucket, 1, strpos(bucket, '-s3-') - 1) END AS tenant,
       count(*) AS objects, sum(size) AS bytes,
       count(DISTINCT CASE WHEN action IN ('catalog', 'convert') THEN source || chr(0) || domain END) AS datasets,
       count(*) FILTER (WHERE action = 'catalog') AS catalog_files,
       count(*) FILTER (WHERE action = 'convert') AS convert_files,
       count(*) FILTER (WHERE action = 'ignore') AS ignored_files,
       count(*) FILTER (WHERE action IN ('access', 'purge')) AS control_files
FROM routed GROUP BY bucket
