-- uses: fact_cost, dim_resource, dim_service, dim_region
SELECT CAST(row_number() OVER (ORDER BY total_net_cost_usd DESC, resource_name, service_name, region_name) AS INTEGER) AS rank,
       resource_name, service_name, region_name, total_net_cost_usd
FROM (
    SELECT r.resource_name, s.service_name, g.region_name, sum(f.net_cost_usd) AS total_net_cost_usd
    FROM fact_cost f
    JOIN dim_resource r ON f.resource_id = r.resource_id
    JOIN dim_service s ON f.service_id = s.service_id
    JOIN dim_region g ON f.region_id = g.region_id
    WHERE f.usage_date >= (SELECT max(usage_date) FROM fact_cost) - INTERVAL 30 DAY
    GROUP BY ALL
)
QUALIFY rank <= 10
