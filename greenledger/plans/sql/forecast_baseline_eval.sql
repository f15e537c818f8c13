-- uses: features, split
SELECT f.series_id, 'seasonal_naive' AS model, count_if(s.split = 'train') AS train_rows,
       count_if(s.split = 'test') AS test_rows,
       avg(abs(f.y - f.lag_7)) FILTER (WHERE s.split = 'test') AS mae,
       sqrt(avg((f.y - f.lag_7) * (f.y - f.lag_7)) FILTER (WHERE s.split = 'test')) AS rmse,
       avg(abs(f.y - f.lag_7) / abs(f.y)) FILTER (WHERE s.split = 'test' AND f.y <> 0) * 100 AS mape_pct
FROM features f JOIN split s USING (series_id, usage_date)
GROUP BY f.series_id
HAVING count_if(s.split = 'train') > 0
