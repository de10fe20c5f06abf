    WITH files AS (
        SELECT * FROM control_files
        WHERE contains(string_split(key, '/')[-1], 'cleanup.txt')
          AND len(list_filter(string_split(key, '/')[1:len(string_split(key, '/')) - 1],
                              lambda x: starts_with(x, '.'))) > 0
    ),
    raw_lines AS (
        SELECT bucket, key, modified_at, body, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS raw
        FROM (SELECT *, string_split(body, chr(10)) AS parts FROM files)
    ),
    lines AS (
        SELECT bucket, key, modified_at, body, CAST(line_no AS INTEGER) AS line_no,
               regexp_replace(regexp_replace(regexp_replace(raw, chr(13) || '$', ''), '^' || chr(65279), ''),
                              '^\s+|\s+$', '', 'g') AS line
        FROM raw_lines
    ),
    settings AS (
        SELECT n.bucket,
               CASE WHEN n.tenant IS NOT NULL
                    THEN coalesce(c.glue, (SELECT arg_max(acronym, line_no) FROM naming_defaults WHERE code = 'gluedb'))
                         || '_' || replace(replace(n.tenant, '-', ''), '_', '') || '_raw' END AS database
        FROM (SELECT DISTINCT bucket,
                     CASE WHEN strpos(bucket, '-s3-') > 0 THEN substr(bucket, 1, strpos(bucket, '-s3-') - 1) END AS tenant
              FROM control_files) n
        LEFT JOIN (
            SELECT bucket, CASE WHEN json_type(body, '$.glue_database') = 'VARCHAR'
                                THEN nullif(json_extract_string(body, '$.glue_database'), '') END AS glue
            FROM tenant_configs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
        ) c USING (bucket)
    ),
    parsed AS (
        SELECT l.*, s.database,
               len(string_split(l.line, '/')) = 2 AND string_split(l.line, '/')[1] <> ''
                   AND string_split(l.line, '/')[2] <> '' AS valid
        FROM lines l LEFT JOIN settings s USING (bucket)
        WHERE l.line <> ''
    ),
    named AS (
        SELECT *, CASE WHEN valid THEN string_split(line, '/')[1] END AS source,
               CASE WHEN valid THEN string_split(line, '/')[2] END AS dataset,
               CASE WHEN valid THEN replace(string_split(line, '/')[2], '-', '_') END AS table_name
        FROM parsed
    ),
    applies AS (
        SELECT n.*, valid AND n.database IS NOT NULL
                    AND EXISTS (SELECT 1 FROM catalog_tables t WHERE t.database = n.database AND t.table_name = n.table_name)
                    AS applies
        FROM named n
    )
    SELECT bucket, key, modified_at, line_no, line, source, dataset, database, table_name,
           CASE WHEN NOT valid OR database IS NULL THEN 'error'
                WHEN applies AND row_number() OVER (PARTITION BY database, table_name, applies
                                                    ORDER BY modified_at, bucket, key, body, line_no) = 1 THEN 'dropped'
                ELSE 'absent' END AS outcome
    FROM applies
