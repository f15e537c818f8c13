-- uses: anomalies
SELECT anomaly_id, resource_id, usage_date, severity, financial_impact_usd, count(*) OVER () AS total_items
FROM anomalies
QUALIFY row_number() OVER (ORDER BY usage_date DESC, resource_id) <= 50
