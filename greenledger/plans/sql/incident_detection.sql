-- uses: anomalies
SELECT i.incident_id, i.resource_id, i.anomaly_type, i.start_date, count(a.usage_date) > 0 AS detected,
       min(a.usage_date) AS first_detected, date_diff('day', i.start_date, min(a.usage_date)) AS days_to_detect,
       count(a.usage_date) AS detected_days, round(coalesce(sum(a.financial_impact_usd), 0), 2) AS detected_impact_usd
FROM (SELECT * REPLACE (CAST(start_date AS DATE) AS start_date) FROM incidents) i
LEFT JOIN anomalies a ON a.resource_id = i.resource_id AND a.usage_date >= i.start_date
                     AND a.usage_date < i.start_date + CAST(i.duration_days AS INTEGER)
GROUP BY i.incident_id, i.resource_id, i.anomaly_type, i.start_date
