WITH {{grant_statements}},
catalog_columns AS (
    SELECT DISTINCT database, table_name AS catalog_name, lower(table_name) AS table_name, lower(c.name) AS column_name
    FROM (SELECT database, table_name,
                 unnest(from_json(columns, '[{"name": "VARCHAR", "type": "VARCHAR"}]')) AS c
          FROM catalog_tables)
),
principals AS (SELECT DISTINCT principal FROM statements WHERE error IS NULL AND principal IS NOT NULL),
closed AS (
    SELECT DISTINCT g.database, st.table_name
    FROM statements st JOIN grant_settings g USING (bucket)
    WHERE st.table_name IS NOT NULL AND st.first_token <> 'LIST' AND g.database IS NOT NULL
),
reads AS (SELECT * FROM effective WHERE permission IN ('SELECT', 'ALL')),
visibility AS (
    SELECT cc.database, cc.catalog_name AS table_name, cc.column_name, p.principal,
           CASE WHEN c.table_name IS NULL
                  OR EXISTS (SELECT 1 FROM reads r WHERE r.database = cc.database AND r.table_name = cc.table_name
                             AND r.principal = p.principal
                             AND (r.scope = 'table' OR (r.scope = 'column' AND r.item = cc.column_name)))
                THEN 'all_rows'
                WHEN EXISTS (SELECT 1 FROM reads r WHERE r.database = cc.database AND r.table_name = cc.table_name
                             AND r.principal = p.principal AND r.scope = 'row')
                THEN 'some_rows' END AS visibility
    FROM catalog_columns cc CROSS JOIN principals p
    LEFT JOIN closed c ON c.database = cc.database AND c.table_name = cc.table_name
)
SELECT * FROM visibility WHERE visibility IS NOT NULL
