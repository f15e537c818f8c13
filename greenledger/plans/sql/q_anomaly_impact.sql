-- uses: fact_anomaly, dim_service
SELECT a.severity, s.service_name, count(*) AS anomaly_count, sum(a.deviation_usd) AS total_unbudgeted_dollar_impact
FROM fact_anomaly a JOIN dim_service s ON a.service_id = s.service_id
GROUP BY a.severity, s.service_name
