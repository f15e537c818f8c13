-- uses: silver
SELECT CAST(row_number() OVER (ORDER BY t DESC, resource_id, resource_name, service_name, department,
                                        environment, region_name) AS INTEGER) AS rank,
       resource_id, resource_name, service_name, department, environment, region_name,
       round(CAST(CAST(t AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_net_cost_usd, round(CAST(CAST(a AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_daily_cost_usd, active_days
FROM (SELECT resource_id, resource_name, service_name, department, environment, region_name,
             sum(net_cost_usd) t, avg(net_cost_usd) a, count(DISTINCT usage_date) AS active_days
      FROM silver GROUP BY ALL)
QUALIFY rank <= 20
