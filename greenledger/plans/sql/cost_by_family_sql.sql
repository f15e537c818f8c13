-- uses: fact_cost, dim_service
SELECT s.service_family, count(*) AS record_count, round(CAST(CAST(sum(f.net_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_net_cost_usd
FROM fact_cost f JOIN dim_service s ON f.service_id = s.service_id
GROUP BY s.service_family
