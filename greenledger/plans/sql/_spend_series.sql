-- uses: silver
SELECT service_family AS series_id, usage_date, sum(net_cost_usd) AS y FROM silver GROUP BY service_family, usage_date
UNION ALL
SELECT 'ALL', usage_date, sum(net_cost_usd) FROM silver GROUP BY usage_date
