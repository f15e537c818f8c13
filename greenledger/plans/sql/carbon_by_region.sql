-- uses: silver
SELECT a.region_id, a.region_name, coalesce(c.country, 'Unknown') AS country,
       round(CAST(CAST(g AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS grid_carbon_intensity_gco2_per_kwh, round(CAST(CAST(e AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_energy_kwh,
       round(CAST(CAST(s2 / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS scope2_kg, round(CAST(CAST(s3 / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS scope3_kg, round(CAST(CAST(t / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_carbon_kg,
       round(CAST(CAST(n AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS net_cost_usd, round(CAST(CAST(t / greatest(n, 0.01) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS carbon_per_dollar_g
FROM (SELECT region_id, region_name, avg(grid_carbon_intensity_gco2_per_kwh) g, sum(energy_consumed_kwh) e,
             sum(scope2_location_based_gco2e) s2, sum(scope3_embodied_gco2e) s3, sum(total_carbon_gco2e) t,
             sum(net_cost_usd) n
      FROM silver GROUP BY region_id, region_name) a
LEFT JOIN region_catalog c ON c.region_id = a.region_id
