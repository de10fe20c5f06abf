WITH RECURSIVE nodes AS (
    SELECT bucket, key, any_value(etag) AS etag, any_value(size) AS size, bucket || '/' || key AS node
    FROM landed_objects WHERE NOT ends_with(key, '/') GROUP BY bucket, key
),
archived AS (
    SELECT node, bucket,
           array_to_string(list_transform(string_split(key, '/'),
                                          lambda x, i: CASE WHEN i = 2 THEN x || '-gen-raw' ELSE x END), '/') AS archive_key
    FROM nodes
),
edges AS (
    SELECT a.node AS a, b.node AS b FROM nodes a JOIN nodes b ON a.etag = b.etag AND a.size = b.size
    WHERE a.node <> b.node
    UNION
    SELECT x.node, n.node FROM archived x JOIN nodes n ON n.bucket = x.bucket AND n.key = x.archive_key
    WHERE x.node <> n.node
    UNION
    SELECT n.node, x.node FROM archived x JOIN nodes n ON n.bucket = x.bucket AND n.key = x.archive_key
    WHERE x.node <> n.node
),
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other
),
groups AS (SELECT node, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY node)
SELECT n.bucket, n.key, g.group_id, g.group_size
FROM nodes n JOIN groups g USING (node) WHERE g.group_size >= 2
