-- uses: fact_carbon
SELECT * FROM fact_carbon
