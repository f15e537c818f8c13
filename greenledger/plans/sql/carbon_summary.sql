-- uses: silver
SELECT round(CAST(CAST(e AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_energy_kwh, round(CAST(CAST(s2 / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS scope2_kg, round(CAST(CAST(s3 / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS scope3_kg,
       round(CAST(CAST(t / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_carbon_kg, round(CAST(CAST(t / 1000 / 1000 AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS total_carbon_tonnes,
       round(CAST(CAST(s2 / 1000 / greatest(t / 1000, 0.001) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS scope2_share_pct,
       round(CAST(CAST(s3 / 1000 / greatest(t / 1000, 0.001) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS scope3_share_pct,
       round(CAST(CAST(t / greatest(n, 0.01) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS carbon_intensity_g_per_usd,
       round(CAST(CAST(t / greatest(e, 0.001) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS carbon_intensity_g_per_kwh
FROM (SELECT coalesce(sum(energy_consumed_kwh), 0) e, coalesce(sum(scope2_location_based_gco2e), 0) s2,
             coalesce(sum(scope3_embodied_gco2e), 0) s3, coalesce(sum(total_carbon_gco2e), 0) t,
             coalesce(sum(net_cost_usd), 0) n FROM silver)
