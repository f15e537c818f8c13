-- uses: silver
SELECT usage_date, round(CAST(CAST(e AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS energy_kwh, round(CAST(CAST(s2 / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS scope2_kg, round(CAST(CAST(s3 / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS scope3_kg,
       round(CAST(CAST(t / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_carbon_kg,
       round(CAST(CAST(avg(t / 1000) OVER (ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS rolling_7d_avg_kg
FROM (SELECT usage_date, coalesce(sum(energy_consumed_kwh), 0) e, coalesce(sum(scope2_location_based_gco2e), 0) s2,
             coalesce(sum(scope3_embodied_gco2e), 0) s3, coalesce(sum(total_carbon_gco2e), 0) t
      FROM silver GROUP BY usage_date)
