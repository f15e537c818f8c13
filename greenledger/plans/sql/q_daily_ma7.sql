-- uses: fact_cost
SELECT usage_date, daily_net_cost_usd,
       avg(daily_net_cost_usd) OVER (ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg_cost
FROM (SELECT usage_date, sum(net_cost_usd) AS daily_net_cost_usd FROM fact_cost GROUP BY usage_date)
