-- uses: fact_cost, dim_region
SELECT r.region_name, r.country, r.continent, sum(f.list_cost_usd) AS total_list_cost_usd,
       sum(f.discount_amount_usd) AS total_discounts_usd, sum(f.net_cost_usd) AS total_net_cost_usd,
       count(DISTINCT f.resource_id) AS active_resources_count
FROM fact_cost f JOIN dim_region r ON f.region_id = r.region_id
GROUP BY r.region_name, r.country, r.continent
