-- uses: forecast_summary
WITH inputs AS (
    SELECT *, round(greatest(coalesce(current_stock, 0), 0) - forecast_mean_daily * lead_time_days, 10) AS cover,
           cover / nullif(demand_std_daily * sqrt(greatest(lead_time_days, 0)), 0) AS z
    FROM forecast_summary JOIN parts_metadata USING (part_id)
), risks AS (
    SELECT *,
           -- The normal tail by Simpson's rule over twelve deviations.
           CASE WHEN lead_time_days <= 0 THEN 0
                WHEN demand_std_daily = 0 THEN (cover < 0)::INT
                WHEN cover = 0 THEN 0.5
                ELSE (z < 0)::INT + CASE WHEN z < 0 THEN -1 ELSE 1 END * 0.004 / 3 / sqrt(2 * pi()) * list_sum([
                    exp(-pow(abs(z) + 0.004 * i, 2) / 2) * CASE WHEN i = 0 THEN 1 ELSE 2 + 2 * (i % 2) END
                    FOR i IN range(3000)
                ]) END AS risk
    FROM inputs
)
SELECT part_id, demand_pattern, 0.95::DOUBLE AS service_level, 1.6448536269514722::DOUBLE AS z_score, lead_time_days,
       coalesce(current_stock, 0) AS current_stock, unit_cost, forecast_mean_daily,
       prediction_lower, forecast_mean_daily AS prediction, prediction_upper, demand_std_daily,
       forecast_mean_daily * lead_time_days AS demand_during_lead_time,
       z_score * demand_std_daily * sqrt(greatest(lead_time_days, 0)) AS safety_stock,
       greatest(safety_stock + demand_during_lead_time, 0) AS reorder_point,
       365 * forecast_mean_daily AS annual_demand, 50::DOUBLE AS order_cost,
       0.2 * unit_cost AS annual_holding_cost_per_unit,
       CASE WHEN annual_demand > 0 AND unit_cost > 0 THEN sqrt(100 * annual_demand / (0.2 * unit_cost)) END AS eoq,
       CASE WHEN risk < 1e-9 THEN 0 ELSE risk END AS stockout_risk,
       CASE WHEN risk < 0.2 THEN 'low' WHEN risk > 0.5 THEN 'high' ELSE 'medium' END AS risk_level,
       newsvendor_quantile, selected_quantile_alpha, selected_quantile_forecast_daily,
       concat_ws(';', CASE WHEN lead_time_days <= 0 THEN 'non_positive_lead_time' END,
                 CASE WHEN current_stock < 0 THEN 'negative_current_stock' END,
                 CASE WHEN coalesce(unit_cost, 0) <= 0 THEN 'non_positive_unit_cost' END) AS warnings
FROM risks
