-- uses: _scenario_costs
SELECT policy, shortage_cost, overage_cost, total_cost, reduction_pct, is_best_baseline
FROM _scenario_costs
WHERE scenario = 'base'
