-- uses: mart_optimization
SELECT optimization_category, resource_id, resource_name, service_name, department, active_days,
       current_monthly_spend, current_monthly_carbon_kg, estimated_monthly_savings_usd,
       estimated_annual_savings_usd, estimated_monthly_carbon_saved_kg
FROM mart_optimization
