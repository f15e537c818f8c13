-- uses: silver
SELECT workload_type, count(*) AS sample_rows,
       CASE WHEN stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL ELSE round(CAST(CAST(corr(x, y) AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE END AS pearson_correlation,
       CASE WHEN stddev_pop(rx) = 0 OR stddev_pop(ry) = 0 THEN NULL ELSE round(CAST(CAST(corr(rx, ry) AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE END AS spearman_correlation
FROM (
    SELECT workload_type, x, y,
           rank() OVER (PARTITION BY workload_type ORDER BY x) + (count(*) OVER (PARTITION BY workload_type, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY workload_type ORDER BY y) + (count(*) OVER (PARTITION BY workload_type, y) - 1) / 2.0 AS ry
    FROM (
        SELECT CASE service_family WHEN 'Compute' THEN 'compute' WHEN 'Serverless' THEN 'serverless'
                                   WHEN 'Analytics' THEN 'analytics' END AS workload_type,
               CASE service_family WHEN 'Compute' THEN avg_cpu_utilization_pct
                                   WHEN 'Serverless' THEN CAST(total_requests AS DOUBLE)
                                   WHEN 'Analytics' THEN usage_quantity END AS x,
               net_cost_usd AS y
        FROM silver
    )
    WHERE workload_type IS NOT NULL AND x IS NOT NULL
)
GROUP BY workload_type
HAVING count(*) > 10
