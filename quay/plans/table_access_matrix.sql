WITH {{grant_statements}},
tables AS (
    SELECT DISTINCT database, table_name AS catalog_name, lower(table_name) AS table_name FROM catalog_tables
),
principals AS (SELECT DISTINCT principal FROM statements WHERE error IS NULL AND principal IS NOT NULL),
closed AS (
    SELECT DISTINCT g.database, st.table_name
    FROM statements st JOIN grant_settings g USING (bucket)
    WHERE st.table_name IS NOT NULL AND st.first_token <> 'LIST' AND g.database IS NOT NULL
),
summary AS (
    SELECT database, table_name, principal, bool_or(scope = 'table') AS has_table, bool_or(scope = 'row') AS has_row,
           count(*) FILTER (WHERE scope = 'column') AS n_columns
    FROM effective WHERE permission IN ('SELECT', 'ALL') GROUP BY database, table_name, principal
)
SELECT t.database, t.catalog_name AS table_name, p.principal,
       CASE WHEN c.table_name IS NULL THEN 'open'
            WHEN coalesce(s.has_table, false) THEN 'full'
            WHEN coalesce(s.has_row, false) OR coalesce(s.n_columns, 0) > 0 THEN 'partial'
            ELSE 'denied' END AS access
FROM tables t CROSS JOIN principals p
LEFT JOIN closed c ON c.database = t.database AND c.table_name = t.table_name
LEFT JOIN summary s ON s.database = t.database AND s.table_name = t.table_name AND s.principal = p.principal
