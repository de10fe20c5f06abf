-- Timestamps are returned as UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', modified_at) AS modified_at) FROM (
    WITH objects AS (
        SELECT bucket, key, any_value(modified_at) AS modified_at FROM landed_objects GROUP BY bucket, key
    ),
    latest AS (SELECT max(modified_at) AS t FROM landed_objects),
    named AS (
        SELECT *, string_split(key, '/') AS seg,
               lower(CASE WHEN contains(string_split(key, '/')[-1], '.')
                          THEN regexp_extract(string_split(key, '/')[-1], '\.([^.]*)$', 1)
                          ELSE string_split(key, '/')[-1] END) AS extension
        FROM objects
    ),
    convert AS (
        SELECT *, array_to_string(list_transform(seg, lambda x, i: CASE WHEN i = 2 THEN x || '-gen-raw' ELSE x END), '/')
                   AS archive_key
        FROM named
        WHERE len(seg) >= 3 AND seg[-1] <> '' AND NOT ends_with(seg[2], '-gen-raw')
          AND len(list_filter(seg[1:len(seg) - 1], lambda x: starts_with(x, '.'))) = 0
          AND extension IN ('xml', 'xls', 'xlsx', 'md')
    )
    SELECT c.bucket, c.key, CASE WHEN c.extension = 'xml' THEN 'xml' WHEN c.extension = 'md' THEN 'markdown'
                                 ELSE 'excel' END AS converter,
           c.extension, c.modified_at,
           CAST(floor((epoch_us((SELECT t FROM latest)) - epoch_us(c.modified_at)) / 86400000000) AS INTEGER) AS age_days
    FROM convert c
    WHERE NOT EXISTS (SELECT 1 FROM objects o WHERE o.bucket = c.bucket AND o.key = c.archive_key)
)
