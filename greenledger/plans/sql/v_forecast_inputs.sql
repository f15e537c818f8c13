-- uses: mart_cost_trends
SELECT usage_date, total_net_cost_usd, rolling_7d_avg_cost, rolling_30d_avg_cost, daily_growth_pct
FROM mart_cost_trends
