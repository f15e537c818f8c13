-- uses: silver
SELECT usage_date, n AS total_net_cost_usd, l AS total_list_cost_usd, d AS total_discount_usd,
       e AS total_energy_kwh, c / 1000 AS total_carbon_kg,
       round(CAST(CAST(avg(n) OVER (ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS rolling_7d_avg_cost,
       round(CAST(CAST(avg(n) OVER (ORDER BY usage_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS rolling_30d_avg_cost,
       CASE WHEN lag(n) OVER (ORDER BY usage_date) IS NULL OR lag(n) OVER (ORDER BY usage_date) = 0 THEN 0.0
            ELSE round(CAST(CAST((n / lag(n) OVER (ORDER BY usage_date) - 1) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE
       END AS daily_growth_pct
FROM (SELECT usage_date, sum(net_cost_usd) n, sum(list_cost_usd) l, sum(discount_amount_usd) d,
             sum(energy_consumed_kwh) e, sum(total_carbon_gco2e) c
      FROM silver GROUP BY usage_date)
