-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', modified_at) AS modified_at) FROM (
    WITH {{grant_statements}},
    shared AS (
        SELECT table_name, lower(column_name) AS column_name FROM duckdb_columns()
        WHERE table_name IN ('customer', 'orders', 'lineitem', 'part', 'supplier', 'nation', 'region', 'events')
    ),
    catalog_cols AS (
        SELECT database, lower(table_name) AS table_name, lower(c.name) AS column_name
        FROM (SELECT database, table_name, unnest(from_json(columns, '[{"name": "VARCHAR", "type": "VARCHAR"}]')) AS c
              FROM catalog_tables)
    ),
    checked AS (
        SELECT st.*, g.database,
               EXISTS (SELECT 1 FROM catalog_cols cc WHERE cc.database = g.database AND cc.table_name = st.table_name)
               OR EXISTS (SELECT 1 FROM catalog_tables ct WHERE ct.database = g.database
                          AND lower(ct.table_name) = st.table_name)
               OR st.table_name IN (SELECT table_name FROM shared) AS known
        FROM statements st LEFT JOIN grant_settings g USING (bucket)
        WHERE st.error IS NULL AND st.verb IN ('GRANT', 'REVOKE')
    ),
    listed AS (
        SELECT bucket, key, modified_at, line_no, line, table_name, database, unnest(list_distinct(columns)) AS item
        FROM checked WHERE known AND scope = 'column'
    )
    SELECT bucket, key, modified_at, line_no, line, table_name, 'unknown_table' AS problem, CAST(NULL AS VARCHAR) AS item
    FROM checked WHERE NOT known
    UNION ALL
    SELECT bucket, key, modified_at, line_no, line, table_name, 'unknown_column' AS problem, item
    FROM listed l
    WHERE NOT EXISTS (SELECT 1 FROM catalog_cols cc WHERE cc.database = l.database AND cc.table_name = l.table_name
                      AND cc.column_name = l.item)
      AND NOT EXISTS (SELECT 1 FROM shared s WHERE s.table_name = l.table_name AND s.column_name = l.item)
)
