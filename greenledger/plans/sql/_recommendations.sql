-- uses: resource_stats
SELECT printf('REC-%s-%03d', tag, row_number() OVER (ORDER BY resource_id)) AS recommendation_id,
       rule_triggered, optimization_category, resource_id AS affected_resource, resource_name, department,
       round(CAST(CAST(monthly_cost_usd AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS current_monthly_cost_usd,
       round(CAST(CAST(monthly_cost_usd - round(CAST(CAST(monthly_cost_usd * cr AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS estimated_optimized_monthly_cost_usd,
       round(CAST(CAST(monthly_cost_usd * cr AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS estimated_monthly_saving_usd,
       round(CAST(CAST(round(CAST(CAST(monthly_cost_usd * cr AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE * 12 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS estimated_annual_saving_usd,
       round(CAST(CAST(monthly_carbon_kg * kr AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS estimated_monthly_carbon_saved_kg
FROM (
    SELECT *,
        CASE r WHEN 1 THEN 'RULE_IDLE_ZOMBIE_TERMINATION' WHEN 2 THEN 'RULE_COMPUTE_RIGHTSIZING'
               WHEN 3 THEN 'RULE_STORAGE_LIFECYCLE_TIER' ELSE 'RULE_GREEN_WORKLOAD_MIGRATION' END AS rule_triggered,
        CASE r WHEN 1 THEN 'idle_zombie' WHEN 2 THEN 'compute_rightsizing' WHEN 3 THEN 'storage_lifecycle'
               ELSE 'green_migration' END AS optimization_category,
        CASE r WHEN 1 THEN 'ZOMBIE' WHEN 2 THEN 'RIGHTSIZE' WHEN 3 THEN 'STORAGE' ELSE 'GREEN' END AS tag,
        CASE r WHEN 1 THEN 1.0 WHEN 2 THEN 0.5 WHEN 3 THEN 0.65 ELSE 0.0 END AS cr,
        CASE r WHEN 1 THEN 1.0 WHEN 2 THEN 0.45 WHEN 3 THEN 0.2 ELSE 0.9 END AS kr
    FROM (
        SELECT *, CASE
            WHEN idle_days >= 7 AND mean_cpu < 3 THEN 1
            WHEN provisioned_vcpu >= 4 AND p95_cpu < 25 AND p95_ram < 40 THEN 2
            WHEN service_family = 'Storage' AND resource_type = 'hot-object' AND mean_read_iops < 0.5
                 AND total_egress_gb < 5 THEN 3
            WHEN grid_carbon_intensity_gco2_per_kwh > 300 AND environment IN ('development', 'staging') THEN 4
            END AS r
        FROM resource_stats
    )
    WHERE r IS NOT NULL
)
