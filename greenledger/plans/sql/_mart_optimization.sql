-- uses: silver
SELECT *, round(CAST(CAST(estimated_monthly_savings_usd * 12 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS estimated_annual_savings_usd,
       round(CAST(CAST(current_monthly_carbon_kg * carbon_ratio AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS estimated_monthly_carbon_saved_kg
FROM (
    SELECT *, round(CAST(CAST(current_monthly_spend * cost_ratio AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS estimated_monthly_savings_usd
    FROM (
        SELECT optimization_category, resource_id, resource_name, service_name, department,
               count(*) AS active_days,
               round(CAST(CAST(sum(net_cost_usd) / (count(*) / 30.0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS current_monthly_spend,
               round(CAST(CAST(sum(total_carbon_gco2e) / 1000 / (count(*) / 30.0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS current_monthly_carbon_kg,
               CASE optimization_category WHEN 'idle_zombie' THEN 1.0 WHEN 'compute_rightsizing' THEN 0.5
                    WHEN 'storage_lifecycle' THEN 0.65 WHEN 'green_migration' THEN 0.0 END AS cost_ratio,
               CASE optimization_category WHEN 'idle_zombie' THEN 1.0 WHEN 'compute_rightsizing' THEN 0.45
                    WHEN 'storage_lifecycle' THEN 0.2 WHEN 'green_migration' THEN 0.9 END AS carbon_ratio
        FROM silver
        WHERE optimization_category <> 'None'
        GROUP BY optimization_category, resource_id, resource_name, service_name, department
    )
)
