-- uses: fact_anomaly
SELECT * FROM fact_anomaly
