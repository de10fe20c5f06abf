WITH objects AS (SELECT DISTINCT bucket, key FROM landed_objects),
parts AS (
    SELECT bucket, key, string_split(key, '/') AS seg, len(string_split(key, '/')) AS n FROM objects
),
named AS (
    SELECT *, seg[1] AS source, seg[2] AS domain, seg[n] AS file_name,
           CASE WHEN n > 3 THEN seg[3:n - 1] ELSE [] END AS dirs,
           len(list_filter(seg[1:n - 1], lambda x: starts_with(x, '.'))) > 0 AS dotted
    FROM parts
),
typed AS (
    SELECT *, lower(CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '\.([^.]*)$', 1)
                         ELSE file_name END) AS extension
    FROM named
),
routed AS (
    SELECT *,
        CASE WHEN ends_with(domain, '-gen-raw') THEN 'ignore'
             WHEN dotted THEN CASE WHEN contains(file_name, 'access-config.txt') THEN 'access'
                                   WHEN contains(file_name, 'cleanup.txt') THEN 'purge'
                                   ELSE 'ignore' END
             WHEN n < 3 OR file_name = '' THEN 'ignore'
             WHEN extension IN ('xml', 'xls', 'xlsx', 'md') THEN 'convert'
             ELSE 'catalog' END AS action
    FROM typed
)
SELECT bucket, key, source, domain, file_name, extension, action,
       CASE WHEN action <> 'convert' THEN NULL
            WHEN extension = 'xml' THEN 'xml'
            WHEN extension IN ('xls', 'xlsx') THEN 'excel'
            ELSE 'markdown' END AS converter,
       replace(domain, '-', '_') AS table_name,
       list_transform(dirs, lambda x, i: CASE WHEN contains(x, '=') THEN split_part(x, '=', 1)
                                           ELSE 'partition_' || CAST(i - 1 AS VARCHAR) END) AS partition_keys,
       list_transform(dirs, lambda x: CASE WHEN contains(x, '=') THEN nullif(substr(x, strpos(x, '=') + 1), '')
                                      ELSE x END) AS partition_values
FROM routed
