-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', last_event_at) AS last_event_at) FROM (
    WITH {{decoded_records}},
    notified AS (
        SELECT bucket, key, list_sort(list(DISTINCT etag) FILTER (WHERE etag IS NOT NULL)) AS notified_etags,
               list_sort(list(DISTINCT size) FILTER (WHERE size IS NOT NULL)) AS notified_sizes,
               max(event_time) AS last_event_at
        FROM decoded WHERE error IS NULL GROUP BY bucket, key
    ),
    listed AS (
        SELECT bucket, key, min(etag) AS listed_etag, min(size) AS listed_size
        FROM landed_objects GROUP BY bucket, key
    )
    SELECT l.bucket, l.key, l.listed_etag, l.listed_size, n.notified_etags, n.notified_sizes, n.last_event_at
    FROM listed l JOIN notified n USING (bucket, key)
    WHERE len(list_filter(n.notified_etags, lambda e: e <> l.listed_etag)) > 0
       OR len(list_filter(n.notified_sizes, lambda s: s <> l.listed_size)) > 0
)
