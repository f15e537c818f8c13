-- uses: fact_anomaly
SELECT anomaly_type, severity, root_cause_description, count(*) AS incident_days_count,
       count(DISTINCT resource_id) AS affected_resources_count,
       round(CAST(CAST(sum(actual_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_actual_cost_usd,
       round(CAST(CAST(sum(expected_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_expected_cost_usd,
       round(CAST(CAST(sum(deviation_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_deviation_usd,
       round(CAST(CAST(avg(deviation_pct) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_deviation_pct,
       min(usage_date) AS earliest_detected, max(usage_date) AS latest_detected
FROM fact_anomaly
GROUP BY ALL
