messages AS (
    SELECT msg_id, min(body) AS body, min(received_at) AS first_received_at FROM notices GROUP BY msg_id
),
parsed AS (
    SELECT msg_id, first_received_at,
           CASE WHEN json_valid(body) AND json_type(body, '$.Records') = 'ARRAY'
                THEN CAST(json_extract(body, '$.Records') AS JSON[]) END AS records
    FROM messages
),
records AS (
    SELECT msg_id, first_received_at, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS rec
    FROM parsed WHERE records IS NOT NULL
),
decoded AS (
    SELECT msg_id, CAST(record_no AS INTEGER) AS record_no,
           json_extract_string(rec, '$.s3.bucket.name') AS bucket,
           coalesce(try(url_decode(replace(json_extract_string(rec, '$.s3.object.key'), '+', ' '))),
                    json_extract_string(rec, '$.s3.object.key')) AS key,
           json_extract_string(rec, '$.awsRegion') AS region,
           json_extract_string(rec, '$.eventName') AS event_name,
           try_cast(json_extract_string(rec, '$.eventTime') AS TIMESTAMPTZ) AS event_time,
           try_cast(json_extract(rec, '$.s3.object.size') AS BIGINT) AS size,
           json_extract_string(rec, '$.s3.object.eTag') AS etag,
           CASE WHEN json_extract_string(rec, '$.s3.object.key') IS NULL THEN 'record has no object key' END AS error,
           first_received_at
    FROM records
    UNION ALL
    SELECT msg_id, 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'body is not JSON with a Records array',
           first_received_at
    FROM parsed WHERE records IS NULL
)
