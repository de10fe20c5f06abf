-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', modified_at) AS modified_at) FROM (
    WITH {{grant_statements}}
    SELECT bucket, key, modified_at, line_no, line, verb, permission, table_name, scope, columns, predicate, principal,
           error
    FROM statements
)
