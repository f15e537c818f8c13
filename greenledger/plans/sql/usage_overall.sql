-- uses: silver
SELECT round(CAST(CAST(avg(avg_cpu_utilization_pct) FILTER (WHERE provisioned_vcpu > 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS overall_mean_cpu_pct,
       round(CAST(CAST(quantile_cont(max_cpu_utilization_pct, 0.95) FILTER (WHERE provisioned_vcpu > 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS overall_p95_cpu_pct,
       round(CAST(CAST(avg(avg_memory_utilization_pct) FILTER (WHERE provisioned_vcpu > 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS overall_mean_ram_pct,
       round(CAST(CAST(quantile_cont(max_memory_utilization_pct, 0.95) FILTER (WHERE provisioned_vcpu > 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS overall_p95_ram_pct,
       round(CAST(CAST(coalesce(sum(runtime_hours) FILTER (WHERE provisioned_vcpu > 0), 0) AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE AS total_compute_hours,
       round(CAST(CAST(coalesce(sum(runtime_hours) FILTER (WHERE is_idle), 0) AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE AS total_idle_hours,
       round(CAST(CAST(coalesce(sum(net_cost_usd) FILTER (WHERE is_idle), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS idle_cost_waste_usd
FROM silver
