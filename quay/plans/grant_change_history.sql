-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', modified_at) AS modified_at) FROM (
    WITH {{grant_statements}},
    ordered AS (
        SELECT *, verb = 'GRANT' AS granted_after,
               row_number() OVER w AS seq, lag(verb = 'GRANT') OVER w AS previous
        FROM grant_tuples
        WINDOW w AS (PARTITION BY database, table_name, principal, permission, scope, item
                     ORDER BY modified_at, bucket, key, body, line_no)
    )
    SELECT database, table_name, principal, permission, scope, item, CAST(seq AS INTEGER) AS seq, verb, modified_at,
           granted_after, CASE WHEN previous IS NULL THEN granted_after ELSE granted_after <> previous END AS changed
    FROM ordered
)
