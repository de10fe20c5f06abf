-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', modified_at) AS modified_at) FROM (
    WITH {{grant_statements}}
    SELECT bucket, key, modified_at, count(*) AS lines,
           count(*) FILTER (WHERE verb = 'GRANT') AS grants, count(*) FILTER (WHERE verb = 'REVOKE') AS revokes,
           count(*) FILTER (WHERE verb = 'LIST') AS lists, count(*) FILTER (WHERE error IS NOT NULL) AS errors,
           count(DISTINCT table_name) AS tables, count(DISTINCT principal) AS principals
    FROM statements GROUP BY bucket, key, modified_at
)
