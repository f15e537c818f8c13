-- uses: mart_optimization
SELECT CAST(row_number() OVER (ORDER BY estimated_annual_savings_usd DESC NULLS LAST, optimization_category, resource_id) AS INTEGER) AS rank,
       optimization_category, resource_name, department, estimated_monthly_savings_usd, estimated_annual_savings_usd
FROM mart_optimization
QUALIFY rank <= 20
