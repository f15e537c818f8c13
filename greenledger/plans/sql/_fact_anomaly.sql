-- uses: silver
SELECT 'f_anm_' || printf('%04d', n) AS anomaly_fact_id,
       date_key, usage_date, resource_id, service_id, region_id, provider_id, anomaly_type,
       actual_cost_usd, expected_cost_usd, deviation_usd, deviation_pct,
       CASE WHEN deviation_usd > 500 OR deviation_pct > 300 THEN 'Critical'
            WHEN deviation_usd > 150 OR deviation_pct > 150 THEN 'High' ELSE 'Medium' END AS severity,
       root_cause_description
FROM (
    SELECT *, round(CAST(CAST(dev4 / greatest(b, 0.01) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS deviation_pct,
           dev4 AS deviation_usd,
           row_number() OVER (ORDER BY date_key, resource_id) AS n
    FROM (
        SELECT s.date_key, s.usage_date, s.resource_id, s.service_id, s.region_id,
               s.cloud_provider AS provider_id, s.anomaly_type, s.net_cost_usd AS actual_cost_usd,
               coalesce(m.base, s.net_cost_usd / 2) AS b,
               round(CAST(CAST(coalesce(m.base, s.net_cost_usd / 2) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS expected_cost_usd,
               round(CAST(CAST(s.net_cost_usd - coalesce(m.base, s.net_cost_usd / 2) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS dev4,
               coalesce(c.root_cause_description, 'Unidentified anomalous operational surge.') AS root_cause_description
        FROM silver s
        LEFT JOIN (SELECT resource_id, quantile_cont(net_cost_usd, 0.5) AS base
                   FROM silver WHERE NOT anomaly_flag GROUP BY resource_id) m USING (resource_id)
        LEFT JOIN anomaly_causes c ON c.anomaly_type = s.anomaly_type
        WHERE s.anomaly_flag
    )
)
