-- uses: spend_series
SELECT series_id, usage_date, y FROM spend_series
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY usage_date DESC) <= 30
