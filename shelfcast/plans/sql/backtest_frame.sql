-- uses: routed_forecast
SELECT part_id, demand_date, t.demand_pattern, t.quantity_demand,
       greatest(rolling_mean_28 - rolling_std_28, 0) AS q10,
       greatest(rolling_mean_7, 0) AS q50,
       greatest(rolling_mean_28 + rolling_std_28, 0) AS q90,
       q50 AS prediction, least(q10, q50, q90) AS raw_lower, greatest(q10, q50, q90) AS raw_upper,
       greatest(coalesce(unit_cost, 0), 0) AS under_cost,
       0.2 * under_cost / 365 AS over_cost,
       CASE WHEN under_cost = 0 THEN 0.5 ELSE under_cost / (under_cost + over_cost) END AS critical_ratio,
       (CASE WHEN critical_ratio <= 0.3 THEN 0.1 WHEN critical_ratio <= 0.7 THEN 0.5 ELSE 0.9 END)::DOUBLE
           AS selected_level,
       CASE selected_level WHEN 0.1 THEN q10 WHEN 0.5 THEN q50 ELSE q90 END AS selected_forecast,
       lag_7, rolling_mean_7 AS moving_average_7, rolling_mean_28 AS moving_average_28, forecast AS series
FROM train_test_split t JOIN routed_forecast USING (part_id, demand_date) JOIN parts_metadata USING (part_id)
