-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', granted_at) AS granted_at) FROM (
    WITH {{grant_statements}}
    SELECT * FROM effective
)
