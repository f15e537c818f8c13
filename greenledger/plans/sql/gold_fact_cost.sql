-- uses: fact_cost
SELECT * FROM fact_cost
