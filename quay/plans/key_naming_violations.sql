WITH objects AS (SELECT DISTINCT bucket, key FROM landed_objects WHERE NOT ends_with(key, '/')),
named AS (
    SELECT *, string_split(key, '/') AS seg, string_split(key, '/')[-1] AS file_name FROM objects
),
shaped AS (
    SELECT *, CASE WHEN len(seg) > 3 THEN seg[3:len(seg) - 1] ELSE [] END AS dirs,
           CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '\.([^.]*)$', 1) ELSE file_name END
               AS raw_ext
    FROM named
),
rules AS (
    SELECT bucket, key, list_sort(list_filter([
        CASE WHEN strpos(bucket, '-s3-') = 0 THEN 'no_tenant' END,
        CASE WHEN len(seg) < 3 THEN 'shallow' END,
        CASE WHEN contains(key, ' ') THEN 'space' END,
        CASE WHEN regexp_matches(key, '[^\x00-\x7F]') THEN 'non_ascii' END,
        CASE WHEN length(key) > 200 THEN 'long' END,
        CASE WHEN len(list_filter(dirs, lambda d: NOT contains(d, '='))) > 0 THEN 'bare_partition' END,
        CASE WHEN len(list_filter(dirs, lambda d: contains(d, '=') AND substr(d, strpos(d, '=') + 1) = '')) > 0
             THEN 'empty_partition_value' END,
        CASE WHEN len(file_name) - len(replace(file_name, '.', '')) >= 2 AND NOT ends_with(file_name, '.csv.gz')
             THEN 'multi_dot' END,
        CASE WHEN raw_ext <> lower(raw_ext) THEN 'upper_extension' END,
        CASE WHEN NOT contains(file_name, '.') THEN 'no_extension' END
    ], lambda v: v IS NOT NULL)) AS violations
    FROM shaped
)
SELECT bucket, key, violations FROM rules WHERE len(violations) > 0
