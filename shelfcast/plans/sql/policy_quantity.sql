-- uses: backtest_frame, demand_variability
SELECT part_id, demand_date, coalesce(v.demand_std, 0) AS demand_std, greatest(lead_time_days, 1) AS lead_days,
       CASE WHEN prediction > 0 AND under_cost > 0 THEN sqrt(2 * 365 * prediction * 50 / (0.2 * under_cost)) ELSE 0 END
           AS eoq,
       greatest(prediction + 1.6448536269514722 * coalesce(v.demand_std, 0) / sqrt(lead_days) + eoq / 365, 0)
           AS fixed_quantity
FROM backtest_frame JOIN parts_metadata USING (part_id) LEFT JOIN demand_variability v USING (part_id)
