-- uses: recommendations
SELECT recommendation_id, affected_resource, optimization_category, estimated_monthly_saving_usd, count(*) OVER () AS total_items
FROM recommendations
QUALIFY row_number() OVER (ORDER BY estimated_monthly_saving_usd DESC, affected_resource) <= 50
