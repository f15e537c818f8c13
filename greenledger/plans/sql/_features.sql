-- uses: spend_series
SELECT series_id, usage_date, y, lag_1, lag_2, lag_7, lag_14, rolling_mean_7, rolling_std_7, rolling_mean_14,
       CAST(isodow(usage_date) >= 6 AS INTEGER) AS is_weekend,
       CAST(last_day(usage_date) = usage_date AS INTEGER) AS is_month_end,
       sin(2 * pi() * day(usage_date) / 31.0) AS dom_sin, cos(2 * pi() * day(usage_date) / 31.0) AS dom_cos,
       CAST(isodow(usage_date) = 1 AS INTEGER) AS dow_0, CAST(isodow(usage_date) = 2 AS INTEGER) AS dow_1,
       CAST(isodow(usage_date) = 3 AS INTEGER) AS dow_2, CAST(isodow(usage_date) = 4 AS INTEGER) AS dow_3,
       CAST(isodow(usage_date) = 5 AS INTEGER) AS dow_4, CAST(isodow(usage_date) = 6 AS INTEGER) AS dow_5,
       CAST(isodow(usage_date) = 7 AS INTEGER) AS dow_6
FROM (
    SELECT series_id, usage_date, y,
           lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 7) OVER w AS lag_7, lag(y, 14) OVER w AS lag_14,
           avg(y) OVER (PARTITION BY series_id ORDER BY usage_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
           stddev_samp(y) OVER (PARTITION BY series_id ORDER BY usage_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7,
           avg(y) OVER (PARTITION BY series_id ORDER BY usage_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_mean_14,
           row_number() OVER w AS pos
    FROM spend_series
    WINDOW w AS (PARTITION BY series_id ORDER BY usage_date)
)
WHERE pos > 14
