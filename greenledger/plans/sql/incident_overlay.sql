-- uses: silver
SELECT s.usage_date, s.resource_id, i.incident_id,
       CASE WHEN i.incident_id IS NOT NULL THEN true ELSE s.anomaly_flag END AS anomaly_flag,
       CASE WHEN i.incident_id IS NOT NULL THEN i.anomaly_type ELSE s.anomaly_type END AS anomaly_type,
       coalesce(i.vcpu_override, s.provisioned_vcpu) AS provisioned_vcpu,
       coalesce(i.avg_cpu_override, s.avg_cpu_utilization_pct) AS avg_cpu_utilization_pct,
       CASE WHEN i.avg_cpu_override IS NOT NULL THEN least(100.0, i.avg_cpu_override + 3) ELSE s.max_cpu_utilization_pct END AS max_cpu_utilization_pct,
       coalesce(i.egress_override_gb, s.network_egress_gb) AS network_egress_gb,
       CASE WHEN i.storage_multiplier IS NOT NULL THEN s.provisioned_storage_gb * i.storage_multiplier ELSE s.provisioned_storage_gb END AS provisioned_storage_gb,
       CASE WHEN i.requests_multiplier IS NOT NULL THEN CAST(floor(s.total_requests * i.requests_multiplier) AS BIGINT) ELSE s.total_requests END AS total_requests,
       CASE WHEN i.usage_multiplier IS NOT NULL THEN s.usage_quantity * i.usage_multiplier ELSE s.usage_quantity END AS usage_quantity,
       CASE WHEN i.cost_multiplier IS NOT NULL THEN s.list_cost_usd * i.cost_multiplier ELSE s.list_cost_usd END AS list_cost_usd
FROM silver s
LEFT JOIN (
    SELECT resource_id, usage_date, w.incident_id AS incident_id, w.anomaly_type AS anomaly_type,
           w.vcpu_override AS vcpu_override, w.avg_cpu_override AS avg_cpu_override,
           w.egress_override_gb AS egress_override_gb, w.storage_multiplier AS storage_multiplier,
           w.requests_multiplier AS requests_multiplier, w.usage_multiplier AS usage_multiplier,
           w.cost_multiplier AS cost_multiplier
    FROM (
        SELECT s2.resource_id, s2.usage_date, arg_max(inc, inc.incident_id) AS w
        FROM (SELECT DISTINCT resource_id, usage_date FROM silver) s2
        JOIN incidents inc ON inc.resource_id = s2.resource_id AND inc.start_date <= s2.usage_date
                           AND s2.usage_date < inc.start_date + inc.duration_days
        GROUP BY s2.resource_id, s2.usage_date
    )
) i ON i.resource_id = s.resource_id AND i.usage_date = s.usage_date
