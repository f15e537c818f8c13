-- uses: silver
SELECT usage_date, resource_id, q AS usage_quantity, p AS list_unit_price_usd, l AS list_cost_usd,
       round(CAST(CAST(l * coalesce(disc, 0) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS discount_amount_usd,
       round(CAST(CAST(l - round(CAST(CAST(l * coalesce(disc, 0) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS net_cost_usd
FROM (
    SELECT *, round(CAST(CAST(raw_l AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS l
    FROM (
        SELECT s.usage_date, s.resource_id, pp.discount_percentage AS disc,
               CASE WHEN s.service_family IN ('Compute', 'Containers', 'Database') THEN s.runtime_hours
                    WHEN s.service_family = 'Storage' THEN round(CAST(CAST(s.provisioned_storage_gb AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE
                    WHEN s.service_family = 'Serverless' THEN round(CAST(CAST(s.total_requests / 1e6 AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE
                    WHEN s.service_family = 'Analytics' THEN s.usage_quantity
                    WHEN s.service_family = 'Networking' THEN round(CAST(CAST(s.network_egress_gb AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE
                    ELSE s.runtime_hours END AS q,
               CASE WHEN s.service_family IN ('Compute', 'Containers') THEN r.rate_usd
                    WHEN s.service_family = 'Database' THEN round(CAST(CAST(r.rate_usd + s.provisioned_storage_gb * c.ssd / 720.0 AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE
                    WHEN s.service_family = 'Storage' THEN round(CAST(CAST(r.rate_usd / 30.0 AS VARCHAR) AS DECIMAL(38,18)), 6)::DOUBLE
                    WHEN s.service_family = 'Serverless' THEN round(CAST(CAST((round(CAST(CAST(s.total_requests / 1e6 AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE * c.fn_req + s.total_requests * 0.15 / 3600.0 * s.provisioned_vcpu * c.fn_cpu) / greatest(round(CAST(CAST(s.total_requests / 1e6 AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE, 0.0001) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE
                    WHEN s.service_family = 'Analytics' THEN c.scan
                    WHEN s.service_family = 'Networking' THEN round(CAST(CAST((s.runtime_hours * c.gw + round(CAST(CAST(s.network_egress_gb AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE * c.eg) / greatest(round(CAST(CAST(s.network_egress_gb AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE, 0.01) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE
                    ELSE 0.10 END AS p,
               CASE WHEN s.service_family IN ('Compute', 'Containers') THEN s.runtime_hours * r.rate_usd
                    WHEN s.service_family = 'Database' THEN s.runtime_hours * round(CAST(CAST(r.rate_usd + s.provisioned_storage_gb * c.ssd / 720.0 AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE
                    WHEN s.service_family = 'Storage' THEN round(CAST(CAST(s.provisioned_storage_gb AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE * round(CAST(CAST(r.rate_usd / 30.0 AS VARCHAR) AS DECIMAL(38,18)), 6)::DOUBLE
                    WHEN s.service_family = 'Serverless' THEN round(CAST(CAST(s.total_requests / 1e6 AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE * c.fn_req + s.total_requests * 0.15 / 3600.0 * s.provisioned_vcpu * c.fn_cpu
                    WHEN s.service_family = 'Analytics' THEN s.usage_quantity * c.scan
                    WHEN s.service_family = 'Networking' THEN s.runtime_hours * c.gw + round(CAST(CAST(s.network_egress_gb AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE * c.eg
                    ELSE s.runtime_hours * 0.10 END AS raw_l
        FROM silver s
        LEFT JOIN rate_card r ON r.rate_key = s.resource_type
        LEFT JOIN pricing_plans pp ON pp.commitment_type = s.pricing_tier
        CROSS JOIN (SELECT max(rate_usd) FILTER (WHERE rate_key = 'block-ssd') AS ssd,
                           max(rate_usd) FILTER (WHERE rate_key = 'fn_million_requests') AS fn_req,
                           max(rate_usd) FILTER (WHERE rate_key = 'fn_vcpu_hour') AS fn_cpu,
                           max(rate_usd) FILTER (WHERE rate_key = 'query_tib_scanned') AS scan,
                           max(rate_usd) FILTER (WHERE rate_key = 'gateway_hour') AS gw,
                           max(rate_usd) FILTER (WHERE rate_key = 'egress_gib') AS eg FROM rate_card) c
    )
)
