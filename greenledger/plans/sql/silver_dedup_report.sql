-- uses: silver
SELECT (SELECT count(*) FROM usage_export) AS raw_rows,
       (SELECT count(*) FROM silver) AS silver_rows,
       (SELECT count(*) FROM usage_export) - (SELECT count(*) FROM silver) AS dropped_rows,
       (SELECT count(*) FROM (SELECT 1 FROM usage_export
                              GROUP BY CAST(usage_date AS DATE), trim(resource_id)
                              HAVING count(*) > 1)) AS keys_with_duplicates
