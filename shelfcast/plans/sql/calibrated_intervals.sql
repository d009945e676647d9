-- uses: calibration_widths
SELECT part_id, demand_date, demand_pattern, side, quantity_demand, prediction, width,
       greatest(prediction - width, 0) AS prediction_lower, prediction + width AS prediction_upper,
       quantity_demand BETWEEN prediction_lower - 1e-9 AND prediction_upper + 1e-9 AS covered
FROM _backtest_halves JOIN calibration_widths USING (demand_pattern)
