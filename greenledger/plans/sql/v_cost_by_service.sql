-- uses: fact_cost, dim_service
SELECT s.service_name, s.service_family, sum(f.list_cost_usd) AS total_list_cost_usd,
       sum(f.discount_amount_usd) AS total_discounts_usd, sum(f.net_cost_usd) AS total_net_cost_usd,
       count(DISTINCT f.resource_id) AS active_resources_count
FROM fact_cost f JOIN dim_service s ON f.service_id = s.service_id
GROUP BY s.service_name, s.service_family
