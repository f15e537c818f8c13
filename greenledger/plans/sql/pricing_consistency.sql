-- uses: silver
SELECT count_if(NOT (abs(list_cost_usd - discount_amount_usd - net_cost_usd) <= 0.01)) = 0 AS consistent,
       count_if(NOT (abs(list_cost_usd - discount_amount_usd - net_cost_usd) <= 0.01)) AS violating_rows
FROM silver
