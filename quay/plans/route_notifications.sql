WITH {{decoded_records}},
{{routed_records}}
SELECT msg_id, record_no, bucket, key, region, action, converter, tenant, account_id, database, table_name,
       partition_keys, partition_values, error
FROM routed
