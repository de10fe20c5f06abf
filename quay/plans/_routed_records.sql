record_keys AS (
    SELECT *, string_split(key, '/') AS seg FROM decoded
),
record_names AS (
    SELECT *, seg[1] AS source, seg[2] AS domain, seg[-1] AS file_name,
           lower(CASE WHEN contains(seg[-1], '.') THEN regexp_extract(seg[-1], '\.([^.]*)$', 1)
                      ELSE seg[-1] END) AS extension,
           CASE WHEN len(seg) > 3 THEN seg[3:len(seg) - 1] ELSE [] END AS dirs,
           len(list_filter(seg[1:len(seg) - 1], lambda x: starts_with(x, '.'))) > 0 AS dotted
    FROM record_keys
),
record_actions AS (
    SELECT *,
        CASE WHEN ends_with(domain, '-gen-raw') THEN 'ignore'
             WHEN dotted THEN CASE WHEN contains(file_name, 'access-config.txt') THEN 'access'
                                   WHEN contains(file_name, 'cleanup.txt') THEN 'purge' ELSE 'ignore' END
             WHEN len(seg) < 3 OR file_name = '' THEN 'ignore'
             WHEN extension IN ('xml', 'xls', 'xlsx', 'md') THEN 'convert'
             ELSE 'catalog' END AS action
    FROM record_names
),
record_settings AS (
    SELECT n.bucket, n.tenant, coalesce(l.account_id, '') AS account_id,
           CASE WHEN n.tenant IS NOT NULL
                THEN coalesce(c.glue, (SELECT arg_max(acronym, line_no) FROM naming_defaults WHERE code = 'gluedb'))
                     || '_' || replace(replace(n.tenant, '-', ''), '_', '') || '_raw' END AS database
    FROM (SELECT DISTINCT bucket,
                 CASE WHEN strpos(bucket, '-s3-') > 0 THEN substr(bucket, 1, strpos(bucket, '-s3-') - 1) END AS tenant
          FROM decoded WHERE bucket IS NOT NULL) n
    LEFT JOIN (SELECT acronym, arg_max(account_id, line_no) AS account_id FROM tenants GROUP BY acronym) l
           ON l.acronym = n.tenant
    LEFT JOIN (
        SELECT bucket, CASE WHEN json_type(body, '$.glue_database') = 'VARCHAR'
                            THEN nullif(json_extract_string(body, '$.glue_database'), '') END AS glue
        FROM tenant_configs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    ) c USING (bucket)
),
routed AS (
    SELECT a.msg_id, a.record_no, a.bucket, a.key, a.region, a.event_time,
           CASE WHEN a.error IS NULL THEN a.action END AS action,
           CASE WHEN a.error IS NULL AND a.action = 'convert'
                THEN CASE WHEN a.extension = 'xml' THEN 'xml' WHEN a.extension IN ('xls', 'xlsx') THEN 'excel'
                          ELSE 'markdown' END END AS converter,
           CASE WHEN a.error IS NULL THEN s.tenant END AS tenant,
           CASE WHEN a.error IS NULL THEN s.account_id END AS account_id,
           CASE WHEN a.error IS NULL THEN s.database END AS database,
           CASE WHEN a.error IS NULL THEN replace(a.domain, '-', '_') END AS table_name,
           CASE WHEN a.error IS NULL THEN list_transform(a.dirs, lambda x, i: CASE WHEN contains(x, '=')
                THEN split_part(x, '=', 1) ELSE 'partition_' || CAST(i - 1 AS VARCHAR) END) END AS partition_keys,
           CASE WHEN a.error IS NULL THEN list_transform(a.dirs, lambda x: CASE WHEN contains(x, '=')
                THEN nullif(substr(x, strpos(x, '=') + 1), '') ELSE x END) END AS partition_values,
           a.error
    FROM record_actions a LEFT JOIN record_settings s USING (bucket)
)
