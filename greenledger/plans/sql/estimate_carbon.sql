-- uses: silver
SELECT usage_date, resource_id, watts AS server_power_avg_watts, kwh AS energy_consumed_kwh, kwh * grid AS scope2_location_based_gco2e,
       s3 AS scope3_embodied_gco2e, kwh * grid + s3 AS total_carbon_gco2e
FROM (
    SELECT *, watts * pue / 1000.0 * runtime_hours AS kwh
    FROM (
        SELECT s.usage_date, s.resource_id, s.runtime_hours,
               coalesce(c.pue_factor, s.pue_factor) AS pue,
               coalesce(c.grid_carbon_intensity_gco2_per_kwh, s.grid_carbon_intensity_gco2_per_kwh) AS grid,
               CASE WHEN s.provisioned_vcpu > 0 THEN 12.5 * s.provisioned_vcpu + 22.5 * s.provisioned_vcpu * s.avg_cpu_utilization_pct / 100.0
                    WHEN s.provisioned_vcpu IS NOT NULL THEN 0.0 END
                   + 0.38 * s.provisioned_memory_gb + 1.2 * s.provisioned_storage_gb / 1000.0 AS watts,
               CASE WHEN s.provisioned_vcpu > 0 THEN 1200000.0 / 35064.0 * (s.provisioned_vcpu / 128.0) * s.runtime_hours
                    WHEN s.provisioned_vcpu IS NOT NULL THEN 0.005 * s.provisioned_storage_gb END AS s3
        FROM silver s LEFT JOIN region_catalog c ON c.region_id = s.region_id
    )
)
