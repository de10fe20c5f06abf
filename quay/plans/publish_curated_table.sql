WITH {{classified_objects}}
SELECT CAST(timezone('UTC', modified_at) AS DATE) AS landing_date, bucket, source, domain,
       count(*) AS files, sum(size) AS bytes
FROM classified WHERE action IN ('catalog', 'convert')
GROUP BY CAST(timezone('UTC', modified_at) AS DATE), bucket, source, domain
