WITH configs AS (
    SELECT bucket, substr(bucket, 1, strpos(bucket, '-s3-') - 1) AS tenant,
           json_extract_string(body, '$.account_id') AS config_account_id
    FROM tenant_configs
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.account_id') = 'VARCHAR'
      AND strpos(bucket, '-s3-') > 0
),
lookup AS (SELECT acronym, arg_max(account_id, line_no) AS account_id FROM tenants GROUP BY acronym)
SELECT c.bucket, c.tenant, c.config_account_id, coalesce(l.account_id, '') AS lookup_account_id
FROM configs c LEFT JOIN lookup l ON l.acronym = c.tenant
WHERE c.config_account_id <> coalesce(l.account_id, '')
