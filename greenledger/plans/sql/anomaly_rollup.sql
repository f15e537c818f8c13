-- uses: anomalies
SELECT 'severity' AS group_type, l.v AS group_value, count(a.anomaly_id) AS anomaly_count,
       round(CAST(CAST(coalesce(sum(a.financial_impact_usd), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS dollar_impact_usd
FROM (VALUES ('Critical'), ('High'), ('Medium'), ('Low')) l(v) LEFT JOIN anomalies a ON a.severity = l.v
GROUP BY l.v
UNION ALL
SELECT 'method', detection_method, count(*), round(CAST(CAST(sum(financial_impact_usd) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE FROM anomalies GROUP BY detection_method
UNION ALL
SELECT 'total', 'all', count(*), round(CAST(CAST(coalesce(sum(financial_impact_usd), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE FROM anomalies
