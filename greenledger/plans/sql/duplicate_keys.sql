-- uses: fact_cost
SELECT resource_id, usage_date, count(*) AS row_count FROM fact_cost GROUP BY ALL HAVING count(*) > 1
