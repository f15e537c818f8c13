-- Silver rows: trimmed ids, latest export per (usage_date, resource_id), bounded values.
SELECT record_id, usage_date, cloud_provider, project_id, project_name, department, cost_center,
       environment, service_id, service_name, service_family, resource_id, resource_name, resource_type,
       region_id, region_name, pricing_tier, pricing_unit, usage_quantity, list_unit_price_usd,
       round(CAST(CAST(list_cost_usd AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS list_cost_usd,
       round(CAST(CAST(discount_amount_usd AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS discount_amount_usd,
       round(CAST(CAST(greatest(0.0, round(CAST(CAST(list_cost_usd AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE
                                 - round(CAST(CAST(discount_amount_usd AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE)
                  AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS net_cost_usd,
       runtime_hours, provisioned_vcpu, provisioned_memory_gb, provisioned_storage_gb,
       CASE WHEN avg_cpu_utilization_pct IS NULL THEN NULL
            ELSE greatest(0.0, least(100.0, avg_cpu_utilization_pct)) END AS avg_cpu_utilization_pct,
       CASE WHEN avg_cpu_utilization_pct IS NULL OR max_cpu_utilization_pct IS NULL THEN NULL
            ELSE greatest(greatest(0.0, least(100.0, avg_cpu_utilization_pct)),
                          greatest(0.0, least(100.0, max_cpu_utilization_pct))) END AS max_cpu_utilization_pct,
       CASE WHEN avg_memory_utilization_pct IS NULL THEN NULL
            ELSE greatest(0.0, least(100.0, avg_memory_utilization_pct)) END AS avg_memory_utilization_pct,
       CASE WHEN avg_memory_utilization_pct IS NULL OR max_memory_utilization_pct IS NULL THEN NULL
            ELSE greatest(greatest(0.0, least(100.0, avg_memory_utilization_pct)),
                          greatest(0.0, least(100.0, max_memory_utilization_pct))) END AS max_memory_utilization_pct,
       disk_read_iops, disk_write_iops, network_ingress_gb, network_egress_gb, total_requests, is_idle,
       pue_factor, grid_carbon_intensity_gco2_per_kwh, server_power_avg_watts, energy_consumed_kwh,
       round(CAST(CAST(scope2_location_based_gco2e AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS scope2_location_based_gco2e,
       round(CAST(CAST(scope3_embodied_gco2e AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS scope3_embodied_gco2e,
       round(CAST(CAST(round(CAST(CAST(scope2_location_based_gco2e AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE
                  + round(CAST(CAST(scope3_embodied_gco2e AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE
           AS total_carbon_gco2e,
       anomaly_flag, anomaly_type, optimization_category, export_time,
       CAST(strftime(usage_date, '%Y%m%d') AS BIGINT) AS date_key
FROM (
    SELECT * REPLACE (CAST(usage_date AS DATE) AS usage_date, trim(project_id) AS project_id,
                      trim(service_id) AS service_id, trim(resource_id) AS resource_id,
                      trim(region_id) AS region_id)
    FROM usage_export
    QUALIFY row_number() OVER (PARTITION BY CAST(usage_date AS DATE), trim(resource_id)
                               ORDER BY export_time DESC, record_id DESC) = 1
)
