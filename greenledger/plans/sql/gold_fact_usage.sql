-- uses: fact_usage
SELECT * FROM fact_usage
