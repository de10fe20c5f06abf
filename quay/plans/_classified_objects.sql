classified AS (
    SELECT *,
        CASE WHEN action <> 'convert' THEN NULL WHEN extension = 'xml' THEN 'xml'
             WHEN extension IN ('xls', 'xlsx') THEN 'excel' ELSE 'markdown' END AS converter,
        replace(domain, '-', '_') AS table_name,
        list_transform(dirs, lambda x, i: CASE WHEN contains(x, '=') THEN split_part(x, '=', 1)
                                               ELSE 'partition_' || CAST(i - 1 AS VARCHAR) END) AS partition_keys,
        list_transform(dirs, lambda x: CASE WHEN contains(x, '=') THEN nullif(substr(x, strpos(x, '=') + 1), '')
                                            ELSE x END) AS partition_values,
        CASE WHEN strpos(bucket, '-s3-') > 0 THEN substr(bucket, 1, strpos(bucket, '-s3-') - 1) END AS bucket_tenant
    FROM (
        SELECT *,
            CASE WHEN ends_with(domain, '-gen-raw') THEN 'ignore'
                 WHEN dotted THEN CASE WHEN contains(file_name, 'access-config.txt') THEN 'access'
                                       WHEN contains(file_name, 'cleanup.txt') THEN 'purge' ELSE 'ignore' END
                 WHEN len(seg) < 3 OR file_name = '' THEN 'ignore'
                 WHEN extension IN ('xml', 'xls', 'xlsx', 'md') THEN 'convert'
                 ELSE 'catalog' END AS action
        FROM (
            SELECT *, seg[1] AS source, seg[2] AS domain, seg[-1] AS file_name,
                   lower(CASE WHEN contains(seg[-1], '.') THEN regexp_extract(seg[-1], '\.([^.]*)$', 1)
                              ELSE seg[-1] END) AS extension,
                   CASE WHEN len(seg) > 3 THEN seg[3:len(seg) - 1] ELSE [] END AS dirs,
                   len(list_filter(seg[1:len(seg) - 1], lambda x: starts_with(x, '.'))) > 0 AS dotted
            FROM (
                SELECT bucket, key, any_value(size) AS size, any_value(modified_at) AS modified_at,
                       string_split(key, '/') AS seg
                FROM landed_objects GROUP BY bucket, key
            )
        )
    )
),
settings AS (
    SELECT n.bucket, n.tenant,
           CASE WHEN n.tenant IS NOT NULL
                THEN coalesce(c.glue, (SELECT arg_max(acronym, line_no) FROM naming_defaults WHERE code = 'gluedb'))
                     || '_' || replace(replace(n.tenant, '-', ''), '_', '') || '_raw' END AS database
    FROM (SELECT DISTINCT bucket,
                 CASE WHEN strpos(bucket, '-s3-') > 0 THEN substr(bucket, 1, strpos(bucket, '-s3-') - 1) END AS tenant
          FROM (SELECT bucket FROM landed_objects UNION SELECT bucket FROM tenant_configs)) n
    LEFT JOIN (
        SELECT bucket, CASE WHEN json_type(body, '$.glue_database') = 'VARCHAR'
                            THEN nullif(json_extract_string(body, '$.glue_database'), '') END AS glue
        FROM tenant_configs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    ) c USING (bucket)
)
