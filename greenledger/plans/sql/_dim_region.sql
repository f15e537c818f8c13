-- uses: silver
SELECT d.region_id, d.region_name, d.pue_factor, d.grid_carbon_intensity_gco2_per_kwh,
       coalesce(c.country, 'Unknown') AS country, coalesce(c.continent, 'Unknown') AS continent,
       coalesce(c.renewable_tier, 'Unknown') AS renewable_tier
FROM (SELECT DISTINCT region_id, region_name, pue_factor, grid_carbon_intensity_gco2_per_kwh FROM silver) d
LEFT JOIN region_catalog c ON c.region_id = d.region_id
