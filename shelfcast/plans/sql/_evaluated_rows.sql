-- uses: _chosen_policies
SELECT quantity_demand, over_cost, fixed_quantity AS fixed, lag_7, moving_average_7, moving_average_28, series,
       coalesce(prediction + safety_multiplier * z * demand_std / sqrt(lead_days) + order_multiplier * eoq / 365, fixed)
           AS optimized
FROM _backtest_halves JOIN policy_quantity USING (part_id, demand_date) LEFT JOIN _chosen_policies
    USING (demand_pattern)
WHERE side = 'evaluation'
