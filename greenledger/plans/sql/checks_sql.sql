-- uses: fact_cost, fact_usage, fact_carbon, fact_anomaly, dim_resource, dim_service, dim_region, mart_anomalies
WITH m AS (
    SELECT 'nulls_fact_cost_keys' AS check_name, (SELECT count_if(cost_fact_id IS NULL OR date_key IS NULL OR resource_id IS NULL OR usage_date IS NULL) FROM fact_cost) AS v
    UNION ALL SELECT 'nulls_fact_usage_keys', (SELECT count_if(usage_fact_id IS NULL OR date_key IS NULL OR resource_id IS NULL OR usage_date IS NULL) FROM fact_usage)
    UNION ALL SELECT 'nulls_fact_carbon_keys', (SELECT count_if(carbon_fact_id IS NULL OR date_key IS NULL OR resource_id IS NULL OR usage_date IS NULL) FROM fact_carbon)
    UNION ALL SELECT 'nulls_fact_anomaly_keys', (SELECT count_if(anomaly_fact_id IS NULL OR date_key IS NULL OR resource_id IS NULL OR usage_date IS NULL) FROM fact_anomaly)
    UNION ALL SELECT 'duplicate_resource_day', (SELECT count(*) FROM (SELECT 1 FROM fact_cost GROUP BY resource_id, usage_date HAVING count(*) > 1))
    UNION ALL SELECT 'non_negative_costs', (SELECT count_if(list_cost_usd < 0 OR discount_amount_usd < 0 OR net_cost_usd < 0) FROM fact_cost)
    UNION ALL SELECT 'price_consistency', (SELECT count_if(NOT (abs(list_cost_usd - discount_amount_usd - net_cost_usd) <= 0.01)) FROM fact_cost)
    UNION ALL SELECT 'orphans_resource', (SELECT count(*) FROM fact_cost f LEFT JOIN (SELECT DISTINCT resource_id FROM dim_resource) d USING (resource_id) WHERE d.resource_id IS NULL)
    UNION ALL SELECT 'orphans_service', (SELECT count(*) FROM fact_cost f WHERE NOT EXISTS (SELECT 1 FROM dim_service d WHERE d.service_id = f.service_id))
    UNION ALL SELECT 'orphans_region', (SELECT count(*) FROM fact_cost f WHERE NOT EXISTS (SELECT 1 FROM dim_region d WHERE d.region_id = f.region_id))
    UNION ALL SELECT 'orphans_date', (SELECT count(*) FROM fact_cost f WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT date_key FROM fact_cost) d WHERE d.date_key = f.date_key))
    UNION ALL SELECT 'anomaly_count_vs_mart', (SELECT count(*) FROM fact_anomaly) - (SELECT coalesce(sum(incident_days_count), 0) FROM mart_anomalies)
)
SELECT check_name, v = 0 AS passed, CAST(v AS DOUBLE) AS metric FROM m
UNION ALL
SELECT 'date_range', coalesce(min(usage_date) <= max(usage_date) AND count(DISTINCT usage_date) > 0, false),
       CAST(count(DISTINCT usage_date) AS DOUBLE) FROM fact_cost
