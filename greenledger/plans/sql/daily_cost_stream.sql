-- uses: silver
SELECT usage_date, sum(net_cost_usd) AS total_net_cost_usd, sum(list_cost_usd) AS total_list_cost_usd,
       sum(discount_amount_usd) AS total_discount_usd, count(*) AS row_count
FROM silver GROUP BY usage_date
