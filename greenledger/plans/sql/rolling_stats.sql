-- uses: rolling
SELECT resource_id, usage_date, value, hist_mean, hist_std, hist_median, hist_mad, hist_q1, hist_q3 FROM rolling
