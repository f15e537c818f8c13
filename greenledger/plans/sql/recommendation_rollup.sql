-- uses: recommendations
SELECT optimization_category, count(*) AS recommendation_count,
       round(CAST(CAST(sum(estimated_monthly_saving_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS monthly_saving_usd,
       round(CAST(CAST(sum(estimated_annual_saving_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS annual_saving_usd,
       round(CAST(CAST(sum(estimated_monthly_carbon_saved_kg) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS monthly_carbon_saved_kg
FROM recommendations GROUP BY optimization_category
UNION ALL
SELECT 'all', count(*), round(CAST(CAST(coalesce(sum(estimated_monthly_saving_usd), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE,
       round(CAST(CAST(coalesce(sum(estimated_annual_saving_usd), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE, round(CAST(CAST(coalesce(sum(estimated_monthly_carbon_saved_kg), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE
FROM recommendations
