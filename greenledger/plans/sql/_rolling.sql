-- uses: silver
SELECT resource_id, usage_date, value, hist_mean, hist_std, hist_median, hist_mad, hist_q1, hist_q3, service_name
FROM (
    SELECT resource_id, usage_date, net_cost_usd AS value, service_name,
           row_number() OVER (PARTITION BY resource_id ORDER BY usage_date) - 1 AS pos,
           count(*) OVER (PARTITION BY resource_id) AS len,
           avg(net_cost_usd) OVER h AS hist_mean,
           stddev_pop(net_cost_usd) OVER h AS hist_std,
           quantile_cont(net_cost_usd, 0.5) OVER h AS hist_median,
           mad(net_cost_usd) OVER h AS hist_mad,
           quantile_cont(net_cost_usd, 0.25) OVER h AS hist_q1,
           quantile_cont(net_cost_usd, 0.75) OVER h AS hist_q3
    FROM silver
    WINDOW h AS (PARTITION BY resource_id ORDER BY usage_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
WHERE pos >= 14 AND len >= 16
