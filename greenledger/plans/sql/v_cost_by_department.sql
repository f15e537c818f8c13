-- uses: fact_cost, dim_resource
SELECT r.department, r.environment, sum(f.list_cost_usd) AS total_list_cost_usd,
       sum(f.discount_amount_usd) AS total_discounts_usd, sum(f.net_cost_usd) AS total_net_cost_usd,
       count(DISTINCT f.resource_id) AS active_resources_count
FROM fact_cost f JOIN dim_resource r ON f.resource_id = r.resource_id
GROUP BY r.department, r.environment
