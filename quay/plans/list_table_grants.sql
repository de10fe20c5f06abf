WITH {{grant_statements}}
SELECT database, table_name, principal, permission, bool_or(scope = 'table') AS table_granted,
       list_sort(coalesce(list(DISTINCT item) FILTER (WHERE scope = 'column'), [])) AS columns,
       list_sort(coalesce(list(DISTINCT item) FILTER (WHERE scope = 'row'), [])) AS predicates
FROM effective GROUP BY database, table_name, principal, permission
