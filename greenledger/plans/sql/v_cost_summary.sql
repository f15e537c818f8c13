-- uses: fact_cost
SELECT count(*) AS total_cost_records, sum(list_cost_usd) AS total_list_cost_usd,
       sum(discount_amount_usd) AS total_discounts_usd, sum(net_cost_usd) AS total_net_cost_usd,
       sum(net_cost_usd) / nullif(count(DISTINCT usage_date), 0) AS avg_daily_net_cost_usd,
       min(usage_date) AS earliest_usage_date, max(usage_date) AS latest_usage_date
FROM fact_cost
