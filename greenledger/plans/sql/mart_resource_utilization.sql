-- uses: silver
SELECT resource_id, resource_name, service_name, resource_type, department, environment,
       arg_min(provisioned_vcpu, usage_date) AS provisioned_vcpu,
       arg_min(provisioned_memory_gb, usage_date) AS provisioned_memory_gb,
       round(CAST(CAST(avg(avg_cpu_utilization_pct) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS mean_cpu_pct,
       round(CAST(CAST(quantile_cont(max_cpu_utilization_pct, 0.95) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p95_cpu_pct,
       round(CAST(CAST(avg(avg_memory_utilization_pct) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS mean_ram_pct,
       round(CAST(CAST(quantile_cont(max_memory_utilization_pct, 0.95) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p95_ram_pct,
       round(CAST(CAST(sum(net_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_net_spend_usd,
       round(CAST(CAST(sum(total_carbon_gco2e) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_carbon_kg,
       count_if(is_idle) AS idle_days_count,
       CASE WHEN count_if(is_idle) > 100 THEN 'Zombie / Abandoned'
            WHEN round(CAST(CAST(quantile_cont(max_cpu_utilization_pct, 0.95) AS VARCHAR) AS DECIMAL(38,18)), 2) < 25 THEN 'Over-Provisioned'
            WHEN round(CAST(CAST(quantile_cont(max_cpu_utilization_pct, 0.95) AS VARCHAR) AS DECIMAL(38,18)), 2) > 85 THEN 'Saturated'
            ELSE 'Healthy' END AS utilization_tier
FROM silver
WHERE provisioned_vcpu > 0
GROUP BY resource_id, resource_name, service_name, resource_type, department, environment
