-- uses: calibrated_intervals, demand_variability
SELECT part_id, avg(b.prediction) AS forecast_mean_daily,
       avg(prediction_lower) AS prediction_lower, avg(prediction_upper) AS prediction_upper,
       avg(selected_forecast) AS selected_quantile_forecast_daily, avg(critical_ratio) AS newsvendor_quantile,
       median(selected_level) AS selected_quantile_alpha, coalesce(max(demand_std), 0) AS demand_std_daily
FROM backtest_frame b
JOIN calibrated_intervals USING (part_id, demand_date)
LEFT JOIN demand_variability USING (part_id)
GROUP BY part_id
