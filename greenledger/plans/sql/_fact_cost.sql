-- uses: fact_rows
SELECT 'f_cst_' || printf('%06d', fact_no) AS cost_fact_id,
       date_key, usage_date, resource_id, service_id, region_id, cloud_provider AS provider_id, pricing_tier,
       usage_quantity, list_unit_price_usd, list_cost_usd, discount_amount_usd, net_cost_usd,
       CASE WHEN runtime_hours > 0 THEN net_cost_usd / runtime_hours ELSE 0.0 END AS effective_hourly_rate
FROM fact_rows
