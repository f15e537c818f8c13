-- uses: fact_rows
SELECT 'f_usg_' || printf('%06d', fact_no) AS usage_fact_id,
       date_key, usage_date, resource_id, service_id, region_id, cloud_provider AS provider_id,
       runtime_hours, usage_quantity, pricing_unit, avg_cpu_utilization_pct, max_cpu_utilization_pct,
       avg_memory_utilization_pct, max_memory_utilization_pct, disk_read_iops, disk_write_iops,
       network_ingress_gb, network_egress_gb, total_requests, is_idle
FROM fact_rows
