-- uses: features
SELECT series_id, usage_date,
       CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY usage_date DESC) <= 30 THEN 'test' ELSE 'train' END AS split
FROM features
