-- uses: silver
SELECT usage_month, project_id, round(CAST(CAST(cost AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS direct_cost_usd,
       round(CAST(CAST(cost / direct_total * shared_total AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS shared_cost_usd,
       round(CAST(CAST(cost + cost / direct_total * shared_total AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_cost_usd,
       round(CAST(CAST((carbon + cost / direct_total * shared_carbon) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_carbon_kg
FROM (
    SELECT *, sum(cost) FILTER (WHERE project_id <> 'prj-shared-platform') OVER (PARTITION BY usage_month) AS direct_total,
           coalesce(sum(cost) FILTER (WHERE project_id = 'prj-shared-platform') OVER (PARTITION BY usage_month), 0) AS shared_total,
           coalesce(sum(carbon) FILTER (WHERE project_id = 'prj-shared-platform') OVER (PARTITION BY usage_month), 0) AS shared_carbon
    FROM (SELECT CAST(date_trunc('month', usage_date) AS DATE) AS usage_month, project_id, sum(net_cost_usd) AS cost,
                 sum(total_carbon_gco2e) AS carbon
          FROM silver GROUP BY ALL)
)
WHERE project_id <> 'prj-shared-platform' AND direct_total > 0
