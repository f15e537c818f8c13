-- uses: mart_anomalies
SELECT * FROM mart_anomalies
