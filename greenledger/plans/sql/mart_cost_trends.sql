-- uses: mart_cost_trends
SELECT * FROM mart_cost_trends
