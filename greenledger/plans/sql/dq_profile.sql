SELECT count(*) AS total_rows, CAST(48 AS INTEGER) AS total_columns, count(DISTINCT record_id) AS unique_records,
       count(DISTINCT usage_date) AS unique_dates, count(DISTINCT resource_id) AS unique_resources,
       min(usage_date) AS min_date, max(usage_date) AS max_date,
       (SELECT sum(n) FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM usage_export) ON COLUMNS(*) INTO NAME k VALUE n))::BIGINT AS total_null_cells,
       count_if(avg_cpu_utilization_pct < 0 OR avg_cpu_utilization_pct > 100) AS cpu_out_of_bounds,
       count_if(avg_memory_utilization_pct < 0 OR avg_memory_utilization_pct > 100) AS ram_out_of_bounds,
       count_if(max_cpu_utilization_pct < avg_cpu_utilization_pct) AS cpu_max_less_than_avg,
       count_if(max_memory_utilization_pct < avg_memory_utilization_pct) AS ram_max_less_than_avg,
       count_if(net_cost_usd < 0) AS negative_costs, count_if(energy_consumed_kwh < 0) AS negative_energy,
       count_if(total_carbon_gco2e < 0) AS negative_carbon,
       count_if(abs(list_cost_usd - discount_amount_usd - net_cost_usd) > 0.001) AS cost_equation_violations,
       count_if(abs(scope2_location_based_gco2e + scope3_embodied_gco2e - total_carbon_gco2e) > 0.002) AS carbon_equation_violations,
       round(CAST(CAST(coalesce(sum(net_cost_usd), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_net_spend_usd,
       round(CAST(CAST(coalesce(sum(energy_consumed_kwh), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_energy_kwh,
       round(CAST(CAST(coalesce(sum(total_carbon_gco2e), 0) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_carbon_kg_co2e,
       count_if(anomaly_flag) AS anomaly_count,
       round(CAST(CAST(count_if(anomaly_flag) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS anomaly_rate_pct
FROM usage_export
