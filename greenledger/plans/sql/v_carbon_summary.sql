-- uses: fact_carbon, fact_cost
SELECT sum(energy_consumed_kwh) AS total_energy_consumed_kwh, sum(scope2_location_based_gco2e) AS total_scope2_operational_gco2e,
       sum(scope3_embodied_gco2e) AS total_scope3_embodied_gco2e, sum(total_carbon_gco2e) AS total_carbon_gco2e,
       sum(total_carbon_gco2e) / nullif((SELECT sum(net_cost_usd) FROM fact_cost), 0) AS avg_carbon_intensity_gco2_per_dollar
FROM fact_carbon
