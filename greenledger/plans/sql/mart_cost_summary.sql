-- uses: silver
SELECT department, project_name, environment, service_family, service_name, region_name,
       round(CAST(CAST(sum(list_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_list_cost_usd,
       round(CAST(CAST(sum(discount_amount_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_discounts_usd,
       round(CAST(CAST(sum(net_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_net_cost_usd,
       round(CAST(CAST(avg(net_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_daily_net_cost_usd,
       round(CAST(CAST(sum(energy_consumed_kwh) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_energy_kwh,
       round(CAST(CAST(sum(total_carbon_gco2e) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_carbon_kg,
       count(DISTINCT resource_id) AS active_resource_count, count(*) AS total_records
FROM silver
GROUP BY ALL
