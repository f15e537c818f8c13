SELECT grouping, group_value, count(*) AS row_count,
       round(CAST(CAST(count(*) * 100.0 / max(total) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_of_rows,
       round(CAST(CAST(sum(net_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS net_cost_usd, round(CAST(CAST(sum(total_carbon_gco2e) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_carbon_kg
FROM (
    SELECT 'anomaly_type' AS grouping, anomaly_type AS group_value, net_cost_usd, total_carbon_gco2e,
           count(*) OVER () AS total FROM usage_export WHERE anomaly_flag
    UNION ALL SELECT 'optimization_category', optimization_category, net_cost_usd, total_carbon_gco2e, count(*) OVER () FROM usage_export
    UNION ALL SELECT 'service_family', service_family, net_cost_usd, total_carbon_gco2e, count(*) OVER () FROM usage_export
    UNION ALL SELECT 'region_name', region_name, net_cost_usd, total_carbon_gco2e, count(*) OVER () FROM usage_export
)
GROUP BY grouping, group_value
