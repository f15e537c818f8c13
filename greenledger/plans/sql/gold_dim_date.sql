-- uses: silver
SELECT CAST(strftime(usage_date, '%Y%m%d') AS BIGINT) AS date_key,
       strftime(usage_date, '%Y-%m-%d') AS full_date,
       CAST(year(usage_date) AS INTEGER) AS year, CAST(quarter(usage_date) AS INTEGER) AS quarter,
       CAST(month(usage_date) AS INTEGER) AS month, monthname(usage_date) AS month_name,
       CAST(weekofyear(usage_date) AS INTEGER) AS week_of_year,
       CAST(day(usage_date) AS INTEGER) AS day_of_month,
       CAST(isodow(usage_date) - 1 AS INTEGER) AS day_of_week, dayname(usage_date) AS day_name,
       isodow(usage_date) >= 6 AS is_weekend, last_day(usage_date) = usage_date AS is_month_end
FROM (SELECT DISTINCT usage_date FROM silver)
