-- uses: fact_anomaly, dim_resource, dim_service, dim_region
SELECT a.anomaly_fact_id, a.usage_date, a.anomaly_type, a.severity, a.actual_cost_usd, a.expected_cost_usd,
       a.deviation_usd, a.deviation_pct, a.root_cause_description, r.resource_name, s.service_name, g.region_name
FROM fact_anomaly a
JOIN dim_resource r ON a.resource_id = r.resource_id
JOIN dim_service s ON a.service_id = s.service_id
JOIN dim_region g ON a.region_id = g.region_id
