-- uses: _profiled_rows
SELECT period, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
       missing_count / row_count AS missing_share, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS std_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM _profiled_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    quantity_demand, lag_7, lag_14, lag_28, rolling_mean_7, rolling_mean_28, rolling_std_28,
    lead_time_days, day_of_week, month, week_of_year
))
GROUP BY period, column_name
