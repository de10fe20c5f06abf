-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', first_received_at) AS first_received_at, timezone('UTC', last_received_at) AS last_received_at) FROM (
    WITH deliveries AS (
        SELECT msg_id, count(*) AS deliveries
        FROM (SELECT DISTINCT msg_id, received_at, receive_count FROM notices)
        GROUP BY msg_id
    )
    SELECT n.msg_id, d.deliveries, max(n.receive_count) AS max_receive_count,
           min(n.received_at) AS first_received_at, max(n.received_at) AS last_received_at,
           min(n.body) AS body
    FROM notices n JOIN deliveries d USING (msg_id)
    GROUP BY n.msg_id, d.deliveries
    HAVING max(n.receive_count) >= 10
)
