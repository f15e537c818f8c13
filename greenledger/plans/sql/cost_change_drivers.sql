-- uses: silver, dim_resource
WITH monthly AS (
    SELECT resource_id, CAST(date_trunc('month', usage_date) AS DATE) AS m, sum(net_cost_usd) AS n,
           coalesce(sum(usage_quantity), 0) AS q
    FROM silver GROUP BY ALL
),
months AS (SELECT m, lag(m) OVER (ORDER BY m) AS m0 FROM (SELECT DISTINCT m FROM monthly)),
now_rows AS (SELECT * FROM monthly JOIN months USING (m) WHERE m0 IS NOT NULL),
old_rows AS (SELECT o.resource_id, months.m, o.n AS n0, o.q AS q0 FROM monthly o JOIN months ON o.m = months.m0),
pairs AS (
    SELECT resource_id, m, n, n0,
           CASE WHEN q0 = 0 THEN 0 ELSE (q / q0 - 1) * n0 END AS volume
    FROM now_rows FULL JOIN old_rows USING (resource_id, m)
)
SELECT m AS usage_month, department, service_id,
       round(coalesce(sum(n0), 0), 2) AS previous_cost_usd,
       round(coalesce(sum(n) FILTER (n0 IS NULL), 0), 2) AS started_usd,
       round(coalesce(-sum(n0) FILTER (n IS NULL), 0), 2) AS stopped_usd,
       round(coalesce(sum(volume) FILTER (n IS NOT NULL AND n0 IS NOT NULL), 0), 2) AS volume_usd,
       round(coalesce(sum(n - n0 - volume), 0), 2) AS rate_usd,
       round(coalesce(sum(n), 0), 2) AS cost_usd
FROM pairs JOIN dim_resource USING (resource_id)
GROUP BY ALL
