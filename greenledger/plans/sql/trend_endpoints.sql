-- uses: silver
SELECT 'cost' AS series, min(usage_date) AS first_date, arg_min(v, usage_date) AS first_value,
       max(usage_date) AS last_date, arg_max(v, usage_date) AS last_value
FROM (SELECT usage_date, round(CAST(CAST(sum(net_cost_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS v FROM silver GROUP BY usage_date)
UNION ALL
SELECT 'carbon', min(usage_date), arg_min(v, usage_date), max(usage_date), arg_max(v, usage_date)
FROM (SELECT usage_date, round(CAST(CAST(coalesce(sum(total_carbon_gco2e), 0) / 1000 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS v FROM silver GROUP BY usage_date)
