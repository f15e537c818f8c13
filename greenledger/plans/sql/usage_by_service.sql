-- uses: silver
SELECT service_family,
       round(CAST(CAST(avg(avg_cpu_utilization_pct) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS mean_cpu_pct,
       round(CAST(CAST(quantile_cont(max_cpu_utilization_pct, 0.95) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p95_cpu_pct,
       round(CAST(CAST(avg(avg_memory_utilization_pct) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS mean_ram_pct,
       round(CAST(CAST(quantile_cont(max_memory_utilization_pct, 0.95) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p95_ram_pct,
       round(CAST(CAST(sum(runtime_hours) AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE AS total_compute_hours,
       round(CAST(CAST(sum(provisioned_storage_gb) AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE AS total_storage_gb,
       round(CAST(CAST(sum(network_egress_gb) AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE AS total_network_egress_gb,
       CAST(sum(total_requests) AS BIGINT) AS total_requests,
       count_if(is_idle) AS idle_resources_count
FROM silver GROUP BY service_family
