-- uses: silver
SELECT resource_id, resource_name, service_name, department, environment, region_name,
       total_net_cost_usd, avg_daily_cost_usd, active_days, 1 AS page, 10 AS page_size,
       count(*) OVER () AS total_items, CAST(greatest(ceil(count(*) OVER () / 10.0), 1) AS INTEGER) AS total_pages
FROM (SELECT resource_id, resource_name, service_name, department, environment, region_name,
             round(CAST(CAST(sum(net_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_net_cost_usd, round(CAST(CAST(avg(net_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_daily_cost_usd,
             count(DISTINCT usage_date) AS active_days
      FROM silver GROUP BY ALL)
QUALIFY row_number() OVER (ORDER BY total_net_cost_usd DESC, resource_id, resource_name, service_name, department,
                                    environment, region_name) <= 10
