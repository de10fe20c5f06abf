access_files AS (
    SELECT * FROM control_files
    WHERE contains(string_split(key, '/')[-1], 'access-config.txt')
      AND len(list_filter(string_split(key, '/')[1:len(string_split(key, '/')) - 1],
                          lambda x: starts_with(x, '.'))) > 0
),
access_lines AS (
    SELECT bucket, key, modified_at, body, CAST(line_no AS INTEGER) AS line_no,
           regexp_replace(regexp_replace(regexp_replace(raw, chr(13) || '$', ''), '^' || chr(65279), ''),
                          '^\s+|\s+$', '', 'g') AS line
    FROM (SELECT bucket, key, modified_at, body, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS raw
          FROM (SELECT *, string_split(body, chr(10)) AS parts FROM access_files))
),
tokens AS (
    SELECT *, regexp_split_to_array(line, '\s+') AS t,
           list_transform(regexp_split_to_array(line, '\s+'), lambda x: upper(x)) AS u,
           len(regexp_split_to_array(line, '\s+')) AS n
    FROM access_lines WHERE line <> ''
),
positions AS (
    SELECT *, CASE WHEN coalesce(list_position(list_reverse(u), 'TO'), 0) > 0
                   THEN n + 1 - list_position(list_reverse(u), 'TO') END AS last_to,
           nullif(coalesce(list_position(u, 'ON'), 0), 0) AS first_on,
           u[1] IN ('GRANT', 'REVOKE') AS is_gr, u[1] = 'LIST' AS is_list
    FROM tokens
),
shapes AS (
    SELECT *, coalesce(is_gr AND n >= 6 AND u[3] = 'ON' AND last_to = n - 1 AND last_to >= 5, false) AS gr_shape,
           CASE WHEN last_to > 6 THEN array_to_string(t[6:last_to - 1], ' ') ELSE '' END AS body_text
    FROM positions
),
scoped AS (
    SELECT *, gr_shape AND last_to = 5 AS table_scope,
           coalesce(gr_shape AND last_to > 5 AND u[5] = 'COLUMNS', false) AS col_scope,
           coalesce(gr_shape AND last_to > 5 AND u[5] = 'ROWS', false) AS row_scope,
           list_transform(list_filter(list_transform(string_split(body_text, ','), lambda c: trim(c)),
                                      lambda c: c <> ''), lambda c: lower(c)) AS col_list,
           coalesce(is_list AND u[2] = 'GRANT' AND u[3] = 'ON' AND (n = 4 OR (n = 6 AND u[5] = 'TO')), false)
               AS list_ok
    FROM shapes
),
validated AS (
    SELECT *, col_scope AND len(col_list) > 0 AS col_ok, row_scope AND last_to > 6 AS row_ok FROM scoped
),
statements AS (
    SELECT bucket, key, modified_at, body, line_no, line, u[1] AS first_token,
           CASE WHEN table_scope OR col_ok OR row_ok OR list_ok
                THEN CASE WHEN is_list THEN 'LIST' ELSE u[1] END END AS verb,
           CASE WHEN table_scope OR col_ok OR row_ok THEN u[2] END AS permission,
           CASE WHEN table_scope OR col_ok OR row_ok OR list_ok THEN lower(t[4])
                WHEN first_on IS NOT NULL THEN lower(t[first_on + 1]) END AS table_name,
           CASE WHEN table_scope THEN 'table' WHEN col_ok THEN 'column' WHEN row_ok THEN 'row' END AS scope,
           CASE WHEN col_ok THEN col_list END AS columns,
           CASE WHEN row_ok THEN body_text END AS predicate,
           CASE WHEN table_scope OR col_ok OR row_ok THEN t[n] WHEN list_ok AND n = 6 THEN t[6] END AS principal,
           CASE WHEN table_scope OR col_ok OR row_ok OR list_ok THEN NULL
                WHEN NOT (is_gr OR is_list) THEN 'unknown verb'
                WHEN is_gr AND last_to IS NULL THEN 'missing TO'
                WHEN col_scope OR row_scope THEN 'empty column list or predicate'
                ELSE 'malformed statement' END AS error
    FROM validated
)
,
grant_settings AS (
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
grant_tuples AS (
    SELECT g.database, st.table_name, st.principal, st.permission, st.scope, st.verb, st.modified_at, st.bucket,
           st.key, st.body, st.line_no,
           unnest(CASE WHEN st.scope = 'table' THEN [''] WHEN st.scope = 'column' THEN list_distinct(st.columns)
                       ELSE [st.predicate] END) AS item
    FROM statements st JOIN grant_settings g USING (bucket)
    WHERE st.error IS NULL AND st.verb IN ('GRANT', 'REVOKE') AND g.database IS NOT NULL
),
effective AS (
    SELECT database, table_name, principal, permission, scope, item, modified_at AS granted_at
    FROM (SELECT *, row_number() OVER (PARTITION BY database, table_name, principal, permission, scope, item
                                       ORDER BY modified_at DESC, bucket DESC, key DESC, body DESC, line_no DESC) AS rn
          FROM grant_tuples)
    WHERE rn = 1 AND verb = 'GRANT'
)
