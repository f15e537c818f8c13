-- uses: silver
SELECT resource_id, avg(avg_cpu_utilization_pct) AS mean_cpu, quantile_cont(max_cpu_utilization_pct, 0.95) AS p95_cpu,
       avg(avg_memory_utilization_pct) AS mean_ram, quantile_cont(max_memory_utilization_pct, 0.95) AS p95_ram,
       sum(network_egress_gb) AS total_egress_gb, avg(disk_read_iops) AS mean_read_iops,
       count_if(is_idle) AS idle_days, count(DISTINCT usage_date) AS total_days,
       coalesce(sum(net_cost_usd), 0) AS total_cost_usd, coalesce(sum(total_carbon_gco2e), 0) / 1000 AS total_carbon_kg,
       coalesce(sum(net_cost_usd), 0) / greatest(count(DISTINCT usage_date), 1) * 30 AS monthly_cost_usd,
       coalesce(sum(total_carbon_gco2e), 0) / 1000 / greatest(count(DISTINCT usage_date), 1) * 30 AS monthly_carbon_kg,
       arg_min(provisioned_vcpu, usage_date) AS provisioned_vcpu, arg_min(resource_type, usage_date) AS resource_type,
       arg_min(resource_name, usage_date) AS resource_name, arg_min(department, usage_date) AS department,
       arg_min(environment, usage_date) AS environment, arg_min(service_family, usage_date) AS service_family,
       arg_min(grid_carbon_intensity_gco2_per_kwh, usage_date) AS grid_carbon_intensity_gco2_per_kwh
FROM silver GROUP BY resource_id
