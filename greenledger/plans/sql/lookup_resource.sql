-- uses: dim_resource, fact_cost
SELECT r.resource_id, r.resource_name, r.resource_type, r.department, r.environment, r.service_id, r.region_id,
       r.provisioned_vcpu, coalesce(sum(f.net_cost_usd), 0) AS total_net_cost_usd, count(DISTINCT f.usage_date) AS active_days
FROM dim_resource r LEFT JOIN fact_cost f ON f.resource_id = r.resource_id
WHERE r.resource_id = 'gw-shared-transit-01'
GROUP BY ALL
