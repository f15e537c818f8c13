-- uses: mart_carbon
SELECT * FROM mart_carbon
