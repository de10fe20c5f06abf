WITH {{decoded_records}},
firsts AS (
    SELECT bucket, key, min(event_time) AS t FROM decoded
    WHERE error IS NULL AND event_time IS NOT NULL GROUP BY bucket, key
)
SELECT bucket, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', t)) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, timezone('UTC', t)) + INTERVAL 15 MINUTE AS window_end, count(*) AS files
FROM firsts GROUP BY bucket, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', t))
