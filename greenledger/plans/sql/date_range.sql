-- uses: fact_cost
SELECT min(usage_date) AS min_date, max(usage_date) AS max_date, count(DISTINCT usage_date) AS distinct_days FROM fact_cost
