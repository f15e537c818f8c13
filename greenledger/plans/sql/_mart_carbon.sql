-- uses: silver
SELECT *, CASE WHEN total_net_spend_usd = 0 THEN NULL
               ELSE round(CAST(CAST(total_carbon_kg * 1000 / total_net_spend_usd AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE END
          AS carbon_per_dollar_gco2e
FROM (
    SELECT region_id, region_name, grid_carbon_intensity_gco2_per_kwh,
           round(CAST(CAST(sum(net_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_net_spend_usd,
           round(CAST(CAST(sum(energy_consumed_kwh) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_energy_kwh,
           round(CAST(CAST(sum(scope2_location_based_gco2e) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS scope2_operational_kg,
           round(CAST(CAST(sum(scope3_embodied_gco2e) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS scope3_embodied_kg,
           round(CAST(CAST(sum(total_carbon_gco2e) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_carbon_kg
    FROM silver GROUP BY ALL
)
