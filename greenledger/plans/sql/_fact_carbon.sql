-- uses: fact_rows
SELECT 'f_crb_' || printf('%06d', fact_no) AS carbon_fact_id,
       date_key, usage_date, resource_id, service_id, region_id, cloud_provider AS provider_id,
       runtime_hours, server_power_avg_watts, energy_consumed_kwh, scope2_location_based_gco2e,
       scope3_embodied_gco2e, total_carbon_gco2e,
       CASE WHEN net_cost_usd > 0
            THEN round(CAST(CAST(total_carbon_gco2e / net_cost_usd AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE
            ELSE 0.0 END AS emissions_per_dollar_usd
FROM fact_rows
