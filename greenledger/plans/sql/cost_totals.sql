-- uses: silver
SELECT round(CAST(CAST(coalesce(sum(list_cost_usd), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_list_cost_usd,
       round(CAST(CAST(coalesce(sum(discount_amount_usd), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_discount_usd,
       round(CAST(CAST(coalesce(sum(net_cost_usd), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_net_cost_usd,
       round(CAST(CAST(coalesce(sum(net_cost_usd), 0) / greatest(count(DISTINCT usage_date), 1) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_daily_net_cost_usd,
       round(CAST(CAST(coalesce(sum(discount_amount_usd), 0) / greatest(coalesce(sum(list_cost_usd), 0), 1) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS discount_pct
FROM silver
