-- uses: rolling, silver
SELECT printf('ANOM-%s-%03d', strftime(usage_date, '%Y%m%d'),
              row_number() OVER (PARTITION BY usage_date ORDER BY resource_id)) AS anomaly_id,
       resource_id, (SELECT arg_min(s.service_name, s.usage_date) FROM silver s WHERE s.resource_id = f.resource_id) AS service_name,
       usage_date, round(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS observed_value, round(CAST(CAST(hist_median AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS expected_value,
       round(CAST(CAST(score AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS anomaly_score, detection_method,
       CASE WHEN gap > 500 OR pct > 300 THEN 'Critical' WHEN gap > 150 OR pct > 150 THEN 'High' ELSE 'Medium' END AS severity,
       round(CAST(CAST(gap AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS financial_impact_usd,
       printf('Daily cost surged to $%.2f (baseline: $%.2f), representing a +%.1f%% deviation (+$%.2f) flagged by %s (score: %.2f).',
              round(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE, round(CAST(CAST(hist_median AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE, round(CAST(CAST(pct AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE, round(CAST(CAST(gap AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE, detection_method, round(CAST(CAST(score AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE) AS explanation
FROM (
    SELECT *, CASE WHEN m > 3.5 THEN 'Rolling Modified MAD' ELSE 'Rolling Z-Score' END AS detection_method,
           CASE WHEN m > 3.5 THEN m ELSE z END AS score
    FROM (
        SELECT *, value - hist_median AS gap, (value - hist_median) / greatest(hist_median, 0.01) * 100 AS pct,
               CASE WHEN hist_std > 0.001 THEN (value - hist_mean) / hist_std ELSE 0 END AS z,
               CASE WHEN hist_mad > 0.001 THEN 0.6745 * (value - hist_median) / hist_mad ELSE 0 END AS m,
               value > hist_q3 + 2 * (hist_q3 - hist_q1) AS fence
        FROM rolling
    )
    WHERE CAST(z > 3 AS INT) + CAST(m > 3.5 AS INT) + CAST(fence AS INT) >= 2 AND gap >= 40
) f
