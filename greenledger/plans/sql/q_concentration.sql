-- uses: silver
SELECT department, environment, sum(t) AS total_net_cost_usd,
       sum(t) / nullif(sum(sum(t)) OVER (), 0) * 100 AS pct_of_total_spend
FROM (SELECT department, environment, round(CAST(CAST(sum(net_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS t
      FROM silver GROUP BY department, project_name, environment, service_family, service_name, region_name)
GROUP BY department, environment
