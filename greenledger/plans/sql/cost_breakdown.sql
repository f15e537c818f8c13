-- uses: silver
SELECT dimension, dimension_value, round(CAST(CAST(l AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS list_cost_usd, round(CAST(CAST(d AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS discount_usd, round(CAST(CAST(n AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS net_cost_usd,
       CASE WHEN sum(n) OVER (PARTITION BY dimension) = 0 THEN NULL
            ELSE round(CAST(CAST(n / sum(n) OVER (PARTITION BY dimension) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS share_pct,
       resource_count
FROM (
    SELECT dimension, dimension_value, sum(list_cost_usd) l, sum(discount_amount_usd) d, sum(net_cost_usd) n,
           count(DISTINCT resource_id) AS resource_count
    FROM (
        SELECT 'cloud_provider' AS dimension, cloud_provider AS dimension_value, * FROM silver
        UNION ALL SELECT 'service_family', service_family, * FROM silver
        UNION ALL SELECT 'region_name', region_name, * FROM silver
        UNION ALL SELECT 'department', department, * FROM silver
        UNION ALL SELECT 'environment', environment, * FROM silver
    )
    GROUP BY dimension, dimension_value
)
