-- uses: silver
SELECT resource_id, resource_name, resource_type, project_id, project_name, department, cost_center,
       environment, service_id, region_id, pricing_tier, provisioned_vcpu, provisioned_memory_gb,
       provisioned_storage_gb
FROM silver
QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY usage_date) = 1
