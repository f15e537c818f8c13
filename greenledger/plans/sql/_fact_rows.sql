-- uses: silver
SELECT *, row_number() OVER (ORDER BY date_key, resource_id) AS fact_no FROM silver
