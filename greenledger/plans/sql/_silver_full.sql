-- uses: silver
SELECT *,
       CASE WHEN provisioned_vcpu > 0 AND runtime_hours > 0
            THEN round(CAST(CAST(net_cost_usd / (provisioned_vcpu * runtime_hours) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE
            ELSE 0.0 END AS cost_per_vcpu_hour,
       CASE WHEN net_cost_usd > 0
            THEN round(CAST(CAST(total_carbon_gco2e / net_cost_usd AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE
            ELSE 0.0 END AS emissions_per_dollar_usd
FROM silver
