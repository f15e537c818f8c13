-- uses: silver
SELECT resource_id, pricing_plan_id, current_tier, round(CAST(CAST(net AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS current_cost_usd,
       round(CAST(CAST(cost AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS plan_cost_usd,
       round(CAST(CAST(net - cost AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS saving_usd
FROM (
    SELECT r.*, pricing_plan_id, (1 - discount_percentage) * CASE WHEN commitment_duration_months > 0
               THEN listed / days * (date_diff('day', first_day, (SELECT max(usage_date) FROM silver)) + 1) ELSE listed END AS cost
    FROM (SELECT resource_id, arg_min(pricing_tier, usage_date) AS current_tier, sum(net_cost_usd) AS net,
                 sum(list_cost_usd) AS listed, count(*) AS days, min(usage_date) AS first_day
          FROM silver GROUP BY resource_id) r
    CROSS JOIN pricing_plans
)
