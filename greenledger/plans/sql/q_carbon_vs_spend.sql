-- uses: mart_carbon
SELECT region_name, grid_carbon_intensity_gco2_per_kwh, total_net_spend_usd, carbon_per_dollar_gco2e
FROM mart_carbon
