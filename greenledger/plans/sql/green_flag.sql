-- uses: silver
SELECT usage_date, resource_id,
       CASE WHEN grid_carbon_intensity_gco2_per_kwh > 300 AND environment IN ('development', 'staging')
                 AND optimization_category = 'None' THEN 'green_migration' ELSE optimization_category END
           AS optimization_category
FROM silver
