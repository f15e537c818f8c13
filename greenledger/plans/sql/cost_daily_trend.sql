-- uses: silver
SELECT usage_date, round(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS net_cost_usd,
       round(CAST(CAST(avg(x) OVER (ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS rolling_7d_avg,
       round(CAST(CAST(avg(x) OVER (ORDER BY usage_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS rolling_30d_avg,
       CASE WHEN coalesce(lag(x, 1) OVER (ORDER BY usage_date), 0) = 0 THEN 0.0
            ELSE round(CAST(CAST((x / lag(x, 1) OVER (ORDER BY usage_date) - 1) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS dod_change_pct,
       CASE WHEN coalesce(lag(x, 30) OVER (ORDER BY usage_date), 0) = 0 THEN 0.0
            ELSE round(CAST(CAST((x / lag(x, 30) OVER (ORDER BY usage_date) - 1) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS mom_change_pct
FROM (SELECT usage_date, sum(net_cost_usd) x FROM silver GROUP BY usage_date)
