WITH d AS (
    SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day FROM notices
),
per_day AS (
    SELECT day, count(*) AS deliveries,
           count(*) FILTER (WHERE receive_count > 1) AS redeliveries,
           max(receive_count) AS max_receive_count
    FROM d GROUP BY day
),
repeats AS (
    SELECT day, sum(k - 1) AS exact_repeats
    FROM (SELECT day, msg_id, sent_at, received_at, receive_count, body, count(*) AS k
          FROM d GROUP BY day, msg_id, sent_at, received_at, receive_count, body)
    GROUP BY day
),
firsts AS (
    SELECT CAST(timezone('UTC', min(received_at)) AS DATE) AS day FROM notices GROUP BY msg_id
),
messages AS (SELECT day, count(*) AS messages FROM firsts GROUP BY day)
SELECT p.day, p.deliveries, coalesce(m.messages, 0) AS messages, p.redeliveries,
       CAST(r.exact_repeats AS BIGINT) AS exact_repeats, p.max_receive_count
FROM per_day p JOIN repeats r USING (day) LEFT JOIN messages m USING (day)
